-- normalize_columns: see marquee.plans.queries.normalize_columns
SELECT src_file, CAST(pos AS INTEGER) AS position, raw_name, replace(lower(regexp_replace(raw_name, '^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), ' ', '_') AS column_name FROM (SELECT src_file, unnest(header) AS raw_name, unnest(range(1, len(header) + 1)) AS pos FROM feed_files)
