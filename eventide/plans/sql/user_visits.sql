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
  SELECT CAST(f[2] AS BIGINT) AS user_id, CAST(f[4] AS BIGINT) AS page,
         strptime(f[5], '%Y-%m-%d %H:%M:%S') AS moment, f[11] <> 'null' AS paid FROM valid
), marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTE, true) AS opens FROM actions
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens)
         OVER (PARTITION BY user_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM marked
)
SELECT user_id, min(moment) AS visit_start, max(moment) AS visit_end, count(*) AS actions, count(DISTINCT page) AS pages,
       bool_or(paid) AS paid
FROM numbered GROUP BY user_id, visit
