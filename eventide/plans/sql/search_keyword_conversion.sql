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
  SELECT f[3] AS session, f[6] AS keyword, strptime(f[5], '%Y-%m-%d %H:%M:%S') AS moment, f FROM valid
), searched AS (
  SELECT keyword, session, count(*) AS searches, min(moment) AS since FROM actions WHERE keyword <> 'null' GROUP BY ALL
), reached AS (
  SELECT s.keyword, session, any_value(searches) AS searches, bool_or(f[7] <> '-1') AS clicked,
         bool_or(f[9] <> 'null') AS ordered, bool_or(f[11] <> 'null') AS paid
  FROM searched s JOIN actions a USING (session) WHERE a.moment >= since GROUP BY s.keyword, session
)
SELECT keyword, CAST(sum(searches) AS BIGINT) AS searches, count(*) AS sessions, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE ordered) AS ordered, count(*) FILTER (WHERE paid) AS paid
FROM reached GROUP BY keyword
