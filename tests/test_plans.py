"""Physical plans: top-k stays bounded, expression jobs stay in the JVM, scans are pruned."""

import pytest

from eventide.plans import actions, collectors, events, lines, sensors, topics


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top10_is_take_ordered(spark, small_dir):
    p = plan(actions.hot_category_top10(spark, small_dir))
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<file_name:string,byte_pos:bigint,value:string>" in p


@pytest.mark.parametrize("job", [
    actions.category_action_counts_job, sensors.sensor_incidents, sensors.tumbling_max_by,
    lines.interval_word_count, events.tag_by_content,
    events.load_balanced_split, topics.stamp_values, collectors.syslog_ingest,
])
def test_expression_jobs_run_without_python(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(topics.delivery_counts(spark, small_dir))
    assert "ReadSchema: struct<offset:bigint>" in p
    p = plan(sensors.range_counters(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint,value:string>" in p


def test_topic_filter_is_pushed_down(spark, small_dir):
    p = plan(topics.topic_relay(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app-log)" in p or \
        "PushedFilters: [IsNotNull(topic), In(topic" in p
