-- profile_columns: see marquee.plans.queries.profile_columns
SELECT * FROM (SELECT 'color' AS column_name, count(*) - count(color) AS n_missing, (count(*) - count(color)) / count(*) AS missing_share, count(DISTINCT color) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'director_name' AS column_name, count(*) - count(director_name) AS n_missing, (count(*) - count(director_name)) / count(*) AS missing_share, count(DISTINCT director_name) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'num_critic_for_reviews' AS column_name, count(*) - count(num_critic_for_reviews) AS n_missing, (count(*) - count(num_critic_for_reviews)) / count(*) AS missing_share, count(DISTINCT num_critic_for_reviews) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'duration' AS column_name, count(*) - count(duration) AS n_missing, (count(*) - count(duration)) / count(*) AS missing_share, count(DISTINCT duration) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'director_facebook_likes' AS column_name, count(*) - count(director_facebook_likes) AS n_missing, (count(*) - count(director_facebook_likes)) / count(*) AS missing_share, count(DISTINCT director_facebook_likes) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'actor_3_facebook_likes' AS column_name, count(*) - count(actor_3_facebook_likes) AS n_missing, (count(*) - count(actor_3_facebook_likes)) / count(*) AS missing_share, count(DISTINCT actor_3_facebook_likes) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'actor_2_name' AS column_name, count(*) - count(actor_2_name) AS n_missing, (count(*) - count(actor_2_name)) / count(*) AS missing_share, count(DISTINCT actor_2_name) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'actor_1_facebook_likes' AS column_name, count(*) - count(actor_1_facebook_likes) AS n_missing, (count(*) - count(actor_1_facebook_likes)) / count(*) AS missing_share, count(DISTINCT actor_1_facebook_likes) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'gross' AS column_name, count(*) - count(gross) AS n_missing, (count(*) - count(gross)) / count(*) AS missing_share, count(DISTINCT gross) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'genres' AS column_name, count(*) - count(genres) AS n_missing, (count(*) - count(genres)) / count(*) AS missing_share, count(DISTINCT genres) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'actor_1_name' AS column_name, count(*) - count(actor_1_name) AS n_missing, (count(*) - count(actor_1_name)) / count(*) AS missing_share, count(DISTINCT actor_1_name) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'movie_title' AS column_name, count(*) - count(movie_title) AS n_missing, (count(*) - count(movie_title)) / count(*) AS missing_share, count(DISTINCT movie_title) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'num_voted_users' AS column_name, count(*) - count(num_voted_users) AS n_missing, (count(*) - count(num_voted_users)) / count(*) AS missing_share, count(DISTINCT num_voted_users) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'cast_total_facebook_likes' AS column_name, count(*) - count(cast_total_facebook_likes) AS n_missing, (count(*) - count(cast_total_facebook_likes)) / count(*) AS missing_share, count(DISTINCT cast_total_facebook_likes) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'actor_3_name' AS column_name, count(*) - count(actor_3_name) AS n_missing, (count(*) - count(actor_3_name)) / count(*) AS missing_share, count(DISTINCT actor_3_name) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'facenumber_in_poster' AS column_name, count(*) - count(facenumber_in_poster) AS n_missing, (count(*) - count(facenumber_in_poster)) / count(*) AS missing_share, count(DISTINCT facenumber_in_poster) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'plot_keywords' AS column_name, count(*) - count(plot_keywords) AS n_missing, (count(*) - count(plot_keywords)) / count(*) AS missing_share, count(DISTINCT plot_keywords) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'movie_imdb_link' AS column_name, count(*) - count(movie_imdb_link) AS n_missing, (count(*) - count(movie_imdb_link)) / count(*) AS missing_share, count(DISTINCT movie_imdb_link) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'num_user_for_reviews' AS column_name, count(*) - count(num_user_for_reviews) AS n_missing, (count(*) - count(num_user_for_reviews)) / count(*) AS missing_share, count(DISTINCT num_user_for_reviews) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'language' AS column_name, count(*) - count(language) AS n_missing, (count(*) - count(language)) / count(*) AS missing_share, count(DISTINCT language) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'country' AS column_name, count(*) - count(country) AS n_missing, (count(*) - count(country)) / count(*) AS missing_share, count(DISTINCT country) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'content_rating' AS column_name, count(*) - count(content_rating) AS n_missing, (count(*) - count(content_rating)) / count(*) AS missing_share, count(DISTINCT content_rating) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'budget' AS column_name, count(*) - count(budget) AS n_missing, (count(*) - count(budget)) / count(*) AS missing_share, count(DISTINCT budget) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'title_year' AS column_name, count(*) - count(title_year) AS n_missing, (count(*) - count(title_year)) / count(*) AS missing_share, count(DISTINCT title_year) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'actor_2_facebook_likes' AS column_name, count(*) - count(actor_2_facebook_likes) AS n_missing, (count(*) - count(actor_2_facebook_likes)) / count(*) AS missing_share, count(DISTINCT actor_2_facebook_likes) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'imdb_score' AS column_name, count(*) - count(imdb_score) AS n_missing, (count(*) - count(imdb_score)) / count(*) AS missing_share, count(DISTINCT imdb_score) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'aspect_ratio' AS column_name, count(*) - count(aspect_ratio) AS n_missing, (count(*) - count(aspect_ratio)) / count(*) AS missing_share, count(DISTINCT aspect_ratio) AS n_distinct FROM movie_catalog
UNION ALL SELECT 'movie_facebook_likes' AS column_name, count(*) - count(movie_facebook_likes) AS n_missing, (count(*) - count(movie_facebook_likes)) / count(*) AS missing_share, count(DISTINCT movie_facebook_likes) AS n_distinct FROM movie_catalog)
