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
)
SELECT file_name, byte_pos,
       strptime(f[5], '%Y-%m-%d %H:%M:%S') AS event_time,
       CAST(f[2] AS BIGINT) AS user_id, f[3] AS session_id, CAST(f[4] AS BIGINT) AS page_id,
       CASE WHEN f[6] <> 'null' THEN f[6] END AS keyword,
       CASE WHEN f[7] <> '-1' THEN CAST(f[7] AS BIGINT) END AS click_category,
       CASE WHEN f[8] <> '-1' THEN CAST(f[8] AS BIGINT) END AS click_product,
       CASE WHEN f[9] <> 'null' THEN CAST(string_split(f[9], ',') AS BIGINT[]) END AS order_categories,
       CASE WHEN f[10] <> 'null' THEN CAST(string_split(f[10], ',') AS BIGINT[]) END AS order_products,
       CASE WHEN f[11] <> 'null' THEN CAST(string_split(f[11], ',') AS BIGINT[]) END AS pay_categories,
       CASE WHEN f[12] <> 'null' THEN CAST(string_split(f[12], ',') AS BIGINT[]) END AS pay_products,
       CAST(f[13] AS BIGINT) AS city_id
FROM valid
