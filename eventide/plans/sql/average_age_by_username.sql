WITH t AS (
  SELECT file_name, line_no, trim(value, ' ') AS v FROM user_json_lines
), o AS (
  SELECT * FROM t WHERE v <> '' AND json_valid(v) AND json_type(v) = 'OBJECT'
), u AS (
  SELECT file_name, line_no,
         CASE WHEN json_type(v, '$.username') = 'VARCHAR' THEN json_extract_string(v, '$.username') END AS username,
         CASE WHEN json_type(v, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.age') AS BIGINT) END AS age
  FROM o
)
SELECT username, CAST(count(age) AS BIGINT) AS n_ages,
       CAST(CASE WHEN count(age) > 0 THEN trunc(sum(age) / count(age)) END AS BIGINT) AS avg_age
FROM u WHERE username IS NOT NULL GROUP BY username
