-- profile_text: see marquee.plans.queries.profile_text
WITH v AS (
  SELECT 'color' AS column_name, color AS value FROM movie_catalog
  UNION ALL SELECT 'director_name' AS column_name, director_name AS value FROM movie_catalog
  UNION ALL SELECT 'actor_2_name' AS column_name, actor_2_name AS value FROM movie_catalog
  UNION ALL SELECT 'genres' AS column_name, genres AS value FROM movie_catalog
  UNION ALL SELECT 'actor_1_name' AS column_name, actor_1_name AS value FROM movie_catalog
  UNION ALL SELECT 'movie_title' AS column_name, movie_title AS value FROM movie_catalog
  UNION ALL SELECT 'actor_3_name' AS column_name, actor_3_name AS value FROM movie_catalog
  UNION ALL SELECT 'plot_keywords' AS column_name, plot_keywords AS value FROM movie_catalog
  UNION ALL SELECT 'movie_imdb_link' AS column_name, movie_imdb_link AS value FROM movie_catalog
  UNION ALL SELECT 'language' AS column_name, language AS value FROM movie_catalog
  UNION ALL SELECT 'country' AS column_name, country AS value FROM movie_catalog
  UNION ALL SELECT 'content_rating' AS column_name, content_rating AS value FROM movie_catalog
)
SELECT column_name, min(length(value)) AS min_len, avg(length(value)) AS avg_len, max(length(value)) AS max_len, count_if(regexp_matches(value, '[^\x00-\x7F]')) AS n_non_ascii FROM v GROUP BY column_name
