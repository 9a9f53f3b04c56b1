WITH s AS (
  SELECT recv_ts, sender, line,
         regexp_extract(line, '^<([0-9]{1,3})>', 0) AS prefix,
         TRY_CAST(regexp_extract(line, '^<([0-9]{1,3})>', 1) AS INTEGER) AS pri
  FROM syslog_lines
), p AS (
  SELECT recv_ts, sender, line, (prefix <> '' AND pri <= 191) AS valid, prefix, pri FROM s
)
SELECT make_timestamp((epoch_us(recv_ts) // 600000000) * 600000000) AS bucket_start,
       CASE WHEN valid THEN pri % 8 END AS severity, CAST(count(*) AS BIGINT) AS n
FROM p GROUP BY ALL
