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
), baskets AS (
  SELECT f[3] AS session, CAST(f[8] AS BIGINT) AS product FROM valid WHERE f[8] <> '-1'
  UNION
  SELECT f[3], CAST(unnest(string_split(f[10], ',')) AS BIGINT) FROM valid WHERE f[10] <> 'null'
  UNION
  SELECT f[3], CAST(unnest(string_split(f[12], ',')) AS BIGINT) FROM valid WHERE f[12] <> 'null'
), pairs AS (
  SELECT a.product, b.product AS related, count(*) AS sessions
  FROM baskets a JOIN baskets b ON a.session = b.session AND a.product <> b.product GROUP BY ALL
)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY sessions DESC, related) AS INTEGER) AS rank, related, sessions
FROM pairs QUALIFY rank <= 10
