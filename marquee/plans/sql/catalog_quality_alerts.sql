-- catalog_quality_alerts: see marquee.plans.queries.catalog_quality_alerts
WITH long AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ('id', 'color', 'director_name', 'actor_2_name', 'genres', 'actor_1_name', 'movie_title',
    'actor_3_name', 'plot_keywords', 'movie_imdb_link', 'language', 'country', 'content_rating', 'unique_key'))::DOUBLE FROM movie_catalog)
  ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS n
FROM long
WHERE NOT isnan(value) AND (value < 0 OR (column_name = 'duration' AND value = 0) OR (column_name = 'imdb_score' AND value > 10)
  OR (column_name = 'aspect_ratio' AND (value < 1 OR value > 4)))
GROUP BY ALL
