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
), clicks AS (
  SELECT area, CAST(f[8] AS BIGINT) AS product, count(*) AS clicks
  FROM valid JOIN cities ON city_id = CAST(f[13] AS BIGINT)
  WHERE f[8] <> '-1' AND area IS NOT NULL GROUP BY ALL
)
SELECT area, CAST(row_number() OVER (PARTITION BY area ORDER BY clicks DESC, product) AS INTEGER) AS rank, product, clicks
FROM clicks QUALIFY rank <= 10
