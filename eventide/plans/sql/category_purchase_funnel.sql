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
), timed AS (
  SELECT CAST(f[2] AS BIGINT) AS u, strptime(f[5], '%Y-%m-%d %H:%M:%S') AS t, f FROM valid
), clicks AS (
  SELECT u, CAST(f[7] AS BIGINT) AS category, min(t) AS t FROM timed WHERE f[7] <> '-1' GROUP BY ALL
), order_items AS (
  SELECT u, CAST(unnest(string_split(f[9], ',')) AS BIGINT) AS category, t FROM timed WHERE f[9] <> 'null'
), pay_items AS (
  SELECT u, CAST(unnest(string_split(f[11], ',')) AS BIGINT) AS category, t FROM timed WHERE f[11] <> 'null'
), orders AS (
  SELECT u, category, min(o.t) AS t FROM clicks c JOIN order_items o USING (u, category) WHERE o.t >= c.t GROUP BY ALL
), pays AS (
  SELECT DISTINCT u, category FROM orders o JOIN pay_items p USING (u, category) WHERE p.t >= o.t
)
SELECT category, count(*) AS clicked, (SELECT count(*) FROM orders o WHERE o.category = c.category) AS ordered,
       (SELECT count(*) FROM pays p WHERE p.category = c.category) AS paid
FROM clicks c GROUP BY category
