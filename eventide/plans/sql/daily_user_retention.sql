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
), active AS (
  SELECT DISTINCT CAST(f[2] AS BIGINT) AS u, CAST(strptime(f[5], '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM valid
), cohorts AS (
  SELECT u, min(day) AS cohort_day FROM active GROUP BY u
), sizes AS (
  SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day
)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, count(*) AS users, cohort_size, count(*) / cohort_size AS share
FROM active JOIN cohorts USING (u) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day_offset, cohort_size
