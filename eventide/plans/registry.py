"""Every named job, for the command line and for tests."""

from __future__ import annotations

from eventide.plans import (actions, collectors, events, lines, sensors, shoppers, streams,
                            topics, users)

JOBS = {
    "hot_category_top10": actions.hot_category_top10,
    "category_click_counts": actions.category_click_counts,
    "category_action_counts": actions.category_action_counts_job,
    "click_action_lines": actions.click_action_lines,
    "parse_action_lines": actions.parse_action_lines,
    "hot_category_top_sessions": actions.hot_category_top_sessions,
    "page_jump_conversion": actions.page_jump_conversion,
    "area_top_products": shoppers.area_top_products,
    "related_products": shoppers.related_products,
    "category_purchase_funnel": shoppers.category_purchase_funnel,
    "daily_user_retention": shoppers.daily_user_retention,
    "user_activity_totals": shoppers.user_activity_totals,
    "daily_area_report": shoppers.daily_area_report,
    "search_keyword_conversion": shoppers.search_keyword_conversion,
    "user_visits": shoppers.user_visits,
    "sensor_incidents": sensors.sensor_incidents,
    "host_traffic_by_hour": collectors.host_traffic_by_hour,
    "parse_measure_lines": sensors.parse_measure_lines,
    "compare_previous": sensors.compare_previous,
    "emit_on_rise": sensors.emit_on_rise,
    "first_per_key": sensors.first_per_key,
    "count_window_tumbling": sensors.count_window_tumbling,
    "count_window_sliding": sensors.count_window_sliding,
    "range_classify": sensors.range_classify,
    "range_counters": sensors.range_counters,
    "tumbling_max_by": sensors.tumbling_max_by,
    "sliding_max_by": sensors.sliding_max_by,
    "tumbling_reduce_max": sensors.tumbling_reduce_max,
    "tumbling_count": sensors.tumbling_count,
    "tumbling_agg_bounds": sensors.tumbling_agg_bounds,
    "tumbling_process": sensors.tumbling_process,
    "tumbling_early_fire": sensors.tumbling_early_fire,
    "interval_value_count": sensors.interval_value_count,
    "abnormal_readings_per_window": sensors.abnormal_readings_per_window,
    "sensor_time_weighted_mean": sensors.sensor_time_weighted_mean,
    "late_window_revisions": sensors.late_window_revisions,
    "nonempty_lines": lines.nonempty_lines,
    "word_count_sorted": lines.word_count_sorted,
    "interval_word_count": lines.interval_word_count,
    "running_char_count": lines.running_char_count,
    "running_sum_per_line": lines.running_sum_per_line,
    "sliding_line_count": lines.sliding_line_count,
    "interval_line_self_join": lines.interval_line_self_join,
    "hash_upsert_distinct_lines": lines.hash_upsert_distinct_lines,
    "line_delivery": lines.line_delivery,
    "index_documents": lines.index_documents,
    "trending_words": lines.trending_words,
    "line_search_index": lines.line_search_index,
    "fan_in_union": lines.fan_in_union,
    "tag_by_content": events.tag_by_content,
    "route_by_type": events.route_by_type,
    "regex_filter_events": events.regex_filter_events,
    "replicate_fan_out": events.replicate_fan_out,
    "load_balanced_split": events.load_balanced_split,
    "time_bucket_sink": events.time_bucket_sink,
    "header_path_sink": events.header_path_sink,
    "rolling_file_sink": events.rolling_file_sink,
    "size_rolled_archive": events.size_rolled_archive,
    "decorated_text_sink": events.decorated_text_sink,
    "events_to_catalog_table": events.events_to_catalog_table,
    "failover_delivery": events.failover_delivery,
    "events_to_topic": events.events_to_topic,
    "consume_topics": topics.consume_topics,
    "topic_relay": topics.topic_relay,
    "stamp_values": topics.stamp_values,
    "interceptor_chain_produce": topics.interceptor_chain_produce,
    "delivery_counts": topics.delivery_counts,
    "offset_audit": topics.offset_audit,
    "constant_partition_produce": topics.constant_partition_produce,
    "publish_measures_keyed": topics.publish_measures_keyed,
    "sensor_topic_window_counts": topics.sensor_topic_window_counts,
    "syslog_ingest": collectors.syslog_ingest,
    "syslog_severity_counts": collectors.syslog_severity_counts,
    "syslog_enrich_headers": collectors.syslog_enrich_headers,
    "ingest_envelopes": collectors.ingest_envelopes,
    "envelope_state_routing": collectors.envelope_state_routing,
    "load_user_json": users.load_user_json,
    "user_sql_age_plus_one": users.user_sql_age_plus_one,
    "user_average_age": users.user_average_age,
    "average_age_by_username": users.average_age_by_username,
    "user_name_prefix": users.user_name_prefix,
    "cumulative_word_count": streams.cumulative_word_count,
    "streaming_category_counts": streams.streaming_category_counts,
    "spool_dir_ingest": streams.spool_dir_ingest,
    "per_batch_line_archive": streams.per_batch_line_archive,
    "tail_resume_lines": streams.tail_resume_lines,
    "file_group_ingest": streams.file_group_ingest,
    "resumable_line_pairs": streams.resumable_line_pairs,
    "streaming_window_late_rows": streams.streaming_window_late_rows,
}
