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
), actions AS (
  SELECT CAST(strptime(f[5], '%Y-%m-%d %H:%M:%S') AS DATE) AS day, area, f
  FROM valid LEFT JOIN cities ON city_id = CAST(f[13] AS BIGINT)
)
SELECT day, area, grouping(day) = 1 AS all_days, grouping(area) = 1 AS all_areas,
       count(DISTINCT CAST(f[2] AS BIGINT)) AS visitors, count(*) FILTER (WHERE f[7] <> '-1') AS clicks,
       count(*) FILTER (WHERE f[9] <> 'null') AS orders, count(*) FILTER (WHERE f[11] <> 'null') AS pays
FROM actions GROUP BY CUBE (day, area) HAVING count(*) > 0
