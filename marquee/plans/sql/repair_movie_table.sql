-- repair_movie_table: see marquee.plans.queries.repair_movie_table
WITH keyed AS (
  SELECT * REPLACE (coalesce(movie_title || '_' || title_year || '.0_' || director_name, unique_key) AS unique_key),
         movie_title IS NOT NULL AND title_year IS NOT NULL AND director_name IS NOT NULL AS known
  FROM movie_catalog
)
SELECT * EXCLUDE (known) FROM keyed
QUALIFY NOT known OR row_number() OVER (PARTITION BY known, unique_key ORDER BY id) = 1
