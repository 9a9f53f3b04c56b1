"""Quarantine and reject tables hold exactly the lines left out of the typed output."""

import os

import duckdb

from eventide.plans import actions, collectors, events, sensors
from eventide.session import run_folder


def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


def count(path, table, where="true"):
    return duckdb.sql(f"SELECT count(*) FROM '{path}/{table}.parquet' WHERE {where}").fetchall()[0][0]


def test_action_quarantine_completes_the_lines(spark, data_root):
    d = odd_dir(data_root)
    out = run_folder(spark, "q_actions")
    valid = actions.parse_action_lines(spark, d, out).count()
    bad = actions.action_quarantine(spark, out)
    distinct = duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT file_name, byte_pos FROM "
                          f"'{d}/action_log.parquet')").fetchall()[0][0]
    assert valid + bad.count() == distinct
    assert bad.count() > 0


def test_measure_rejects_have_reasons(spark, data_root):
    d = odd_dir(data_root)
    out = run_folder(spark, "q_measures")
    valid = sensors.parse_measure_lines(spark, d, out).count()
    rejects = sensors.measure_rejects(spark, out)
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"short", "bad_value"} and reasons
    assert valid + rejects.count() == duckdb.sql(
        f"SELECT count(DISTINCT seq) FROM '{d}/measure_lines.parquet'").fetchall()[0][0]


def test_envelope_quarantine_keeps_post_ids(spark, data_root):
    d = odd_dir(data_root)
    out = run_folder(spark, "q_envelopes")
    events_with_posts = {r.post_id for r in collectors.ingest_envelopes(spark, d, out).collect()}
    bad = {r.post_id for r in spark.read.parquet(out).collect()}
    assert bad and not (bad & events_with_posts)


def test_failover_falls_back_when_first_target_fails(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = events.failover_delivery(spark, d, fail_targets=("k2",))
    targets = {r.target for r in got.select("target").distinct().collect()}
    assert targets == {"k1"}
    assert got.count() == count(d, "agent_events")
