"""Job-level behaviour that the SQL statements do not cover."""

from pyspark.sql import Observation

from eventide.plans import sensors, shoppers


def test_range_classify_counters_come_from_the_same_pass(spark, small_dir):
    obs = Observation()
    rows = sensors.range_classify(spark, small_dir, obs).collect()
    counts = obs.get
    assert counts["normal"] == sum(r.label == "normal" for r in rows)
    assert counts["abnormal"] == sum(r.label == "abnormal" for r in rows)
    total = sensors.range_counters(spark, small_dir).first()
    assert (total.normal, total.abnormal) == (counts["normal"], counts["abnormal"])


def test_tumbling_process_default_function_matches_builtins(spark, small_dir):
    from pyspark.sql import functions as F

    from eventide.operators import windows

    got = {(r.key, r.window_start): (r.n, r.min_value, r.max_value, r.median_value, r.first_seq, r.last_seq)
           for r in sensors.tumbling_process(spark, small_dir).collect()}
    m = windows.with_window(sensors.valid_measures(spark, small_dir), "event_ts", "3 seconds")
    want = {(r.key, r.window_start): (r.n, r.lo, r.hi, r.med, r.fs, r.ls) for r in m.groupBy(
        "key", "window_start").agg(F.count("*").alias("n"), F.min("value").alias("lo"),
                                   F.max("value").alias("hi"), F.median("value").alias("med"),
                                   F.min("seq").alias("fs"), F.max("seq").alias("ls")).collect()}
    assert got == want


def test_related_products_use_every_task_slot(spark, small_dir):
    """Small inputs make many pairs, so the work is not merged into few tasks."""
    assert shoppers.related_products(spark, small_dir).rdd.getNumPartitions() >= 4
