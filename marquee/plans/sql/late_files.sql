-- late_files: see marquee.plans.queries.late_files
SELECT f.src_file, f.batch_date, f.landed_at, CAST(CAST(f.landed_at AT TIME ZONE 'UTC' AS DATE) - f.batch_date AS INTEGER) AS lag_days, (SELECT count(*) FROM feed_rows r WHERE r.src_file = f.src_file) AS n_lines FROM feed_files f WHERE CAST(f.landed_at AT TIME ZONE 'UTC' AS DATE) - f.batch_date >= 2
