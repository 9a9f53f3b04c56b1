WITH lines AS (
  SELECT DISTINCT file_name, byte_pos, value FROM action_log
), f AS (
  SELECT file_name, byte_pos,
         string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, '_') AS f
  FROM lines
), valid AS (
  SELECT file_name, byte_pos, f FROM f
  WHERE len(f) >= 13
    AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND regexp_full_match(f[13], '[0-9]+')
    AND regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(f[7], '-1|[0-9]+') AND regexp_full_match(f[8], '-1|[0-9]+')
    AND regexp_full_match(f[9], 'null|[0-9]+(,[0-9]+)*')
    AND regexp_full_match(f[10], 'null|[0-9]+(,[0-9]+)*')
    AND regexp_full_match(f[11], 'null|[0-9]+(,[0-9]+)*')
    AND regexp_full_match(f[12], 'null|[0-9]+(,[0-9]+)*')
), parts AS (
  SELECT CAST(f[7] AS BIGINT) AS category, 0 AS kind FROM valid WHERE f[7] <> '-1'
  UNION ALL
  SELECT CAST(unnest(string_split(f[9], ',')) AS BIGINT), 1 FROM valid WHERE f[9] <> 'null'
  UNION ALL
  SELECT CAST(unnest(string_split(f[11], ',')) AS BIGINT), 2 FROM valid WHERE f[11] <> 'null'
), counts AS (
  SELECT category,
         CAST(count(*) FILTER (WHERE kind = 0) AS BIGINT) AS clicks,
         CAST(count(*) FILTER (WHERE kind = 1) AS BIGINT) AS orders,
         CAST(count(*) FILTER (WHERE kind = 2) AS BIGINT) AS pays
  FROM parts GROUP BY category
)
SELECT category, clicks, orders, pays FROM counts
