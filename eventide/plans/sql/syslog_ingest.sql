WITH s AS (
  SELECT recv_ts, sender, line,
         regexp_extract(line, '^<([0-9]{1,3})>', 0) AS prefix,
         TRY_CAST(regexp_extract(line, '^<([0-9]{1,3})>', 1) AS INTEGER) AS pri
  FROM syslog_lines
), p AS (
  SELECT recv_ts, sender, line, (prefix <> '' AND pri <= 191) AS valid, prefix, pri FROM s
)
SELECT recv_ts, sender,
       CASE WHEN valid THEN pri // 8 END AS facility, CASE WHEN valid THEN pri % 8 END AS severity,
       CASE WHEN valid THEN substr(line, length(prefix) + 1) ELSE line END AS body, valid
FROM p
