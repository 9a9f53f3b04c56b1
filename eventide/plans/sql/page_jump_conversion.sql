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
), a AS (
  SELECT file_name, byte_pos, f[3] AS session_id, strptime(f[5], '%Y-%m-%d %H:%M:%S') AS t,
         CAST(f[4] AS BIGINT) AS page_id
  FROM valid
), s AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY t, file_name, byte_pos) AS next_page
  FROM a
), v AS (
  SELECT page_id, CAST(count(*) AS BIGINT) AS visits FROM s GROUP BY page_id
), j AS (
  SELECT page_id, next_page, CAST(count(*) AS BIGINT) AS jumps FROM s WHERE next_page IS NOT NULL GROUP BY ALL
)
SELECT j.page_id AS from_page, j.next_page AS to_page, jumps, visits, jumps / visits AS rate
FROM j JOIN v USING (page_id)
