-- profile_histogram: see marquee.plans.queries.profile_histogram
WITH v AS (
  SELECT 'num_critic_for_reviews' AS column_name, CAST(num_critic_for_reviews AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'duration' AS column_name, CAST(duration AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'director_facebook_likes' AS column_name, CAST(director_facebook_likes AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'actor_3_facebook_likes' AS column_name, CAST(actor_3_facebook_likes AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'actor_1_facebook_likes' AS column_name, CAST(actor_1_facebook_likes AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'gross' AS column_name, CAST(gross AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'num_voted_users' AS column_name, CAST(num_voted_users AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'cast_total_facebook_likes' AS column_name, CAST(cast_total_facebook_likes AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'facenumber_in_poster' AS column_name, CAST(facenumber_in_poster AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'num_user_for_reviews' AS column_name, CAST(num_user_for_reviews AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'budget' AS column_name, CAST(budget AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'title_year' AS column_name, CAST(title_year AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'actor_2_facebook_likes' AS column_name, CAST(actor_2_facebook_likes AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'imdb_score' AS column_name, CAST(imdb_score AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'aspect_ratio' AS column_name, CAST(aspect_ratio AS DOUBLE) AS value FROM movie_catalog
  UNION ALL SELECT 'movie_facebook_likes' AS column_name, CAST(movie_facebook_likes AS DOUBLE) AS value FROM movie_catalog
), b AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM v GROUP BY column_name)
SELECT column_name, CAST(CASE WHEN lo = hi THEN 1 WHEN value = hi THEN 10 ELSE 1 + floor(10 * (value - lo) / (hi - lo)) END AS INTEGER) AS bin, count(*) AS n FROM v JOIN b USING (column_name) WHERE value IS NOT NULL GROUP BY 1, 2
