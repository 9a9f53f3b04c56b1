SELECT recv_ts, CAST(epoch_us(recv_ts) // 1000 AS VARCHAR) AS timestamp, sender AS hostname,
       'collector-01' AS hn, line AS body
FROM syslog_lines
