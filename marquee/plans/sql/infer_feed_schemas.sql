-- infer_feed_schemas: see marquee.plans.queries.infer_feed_schemas
WITH elements AS (
  SELECT src_file, CAST(position AS INTEGER) AS position,
         replace(lower(regexp_replace(raw, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), ' ', '_') AS column_name
  FROM (SELECT src_file, unnest(header) AS raw, generate_subscripts(header, 1) AS position FROM feed_files)
), fields AS (
  UNPIVOT (SELECT src_file, coalesce(COLUMNS(* EXCLUDE (src_file, src_line)), '') FROM feed_rows)
  ON COLUMNS(* EXCLUDE (src_file)) INTO NAME column_name VALUE field
), judged AS (
  SELECT src_file, column_name, trim(field, e' \t\n\r\f\v') AS text,
         field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
                   'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing
  FROM fields
), typed AS (
  SELECT src_file, column_name, count_if(missing) AS n_missing,
         CASE WHEN count_if(NOT missing) = 0 THEN 'double'
              WHEN bool_and(missing OR (regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL)) THEN 'bigint'
              WHEN bool_and(missing OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
              ELSE 'string' END AS inferred_type
  FROM judged GROUP BY ALL
), sizes AS (SELECT src_file, count(*) AS n_lines FROM feed_rows GROUP BY ALL)
SELECT src_file, position, column_name, coalesce(inferred_type, 'double') AS inferred_type, coalesce(n_missing, n_lines, 0) AS n_missing
FROM elements LEFT JOIN typed USING (src_file, column_name) LEFT JOIN sizes USING (src_file)
