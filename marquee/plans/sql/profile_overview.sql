-- profile_overview: see marquee.plans.queries.profile_overview
SELECT count(*) AS n_rows, 28 AS n_columns, sum(CAST(color IS NULL AS BIGINT) + CAST(director_name IS NULL AS BIGINT) + CAST(num_critic_for_reviews IS NULL AS BIGINT) + CAST(duration IS NULL AS BIGINT) + CAST(director_facebook_likes IS NULL AS BIGINT) + CAST(actor_3_facebook_likes IS NULL AS BIGINT) + CAST(actor_2_name IS NULL AS BIGINT) + CAST(actor_1_facebook_likes IS NULL AS BIGINT) + CAST(gross IS NULL AS BIGINT) + CAST(genres IS NULL AS BIGINT) + CAST(actor_1_name IS NULL AS BIGINT) + CAST(movie_title IS NULL AS BIGINT) + CAST(num_voted_users IS NULL AS BIGINT) + CAST(cast_total_facebook_likes IS NULL AS BIGINT) + CAST(actor_3_name IS NULL AS BIGINT) + CAST(facenumber_in_poster IS NULL AS BIGINT) + CAST(plot_keywords IS NULL AS BIGINT) + CAST(movie_imdb_link IS NULL AS BIGINT) + CAST(num_user_for_reviews IS NULL AS BIGINT) + CAST(language IS NULL AS BIGINT) + CAST(country IS NULL AS BIGINT) + CAST(content_rating IS NULL AS BIGINT) + CAST(budget IS NULL AS BIGINT) + CAST(title_year IS NULL AS BIGINT) + CAST(actor_2_facebook_likes IS NULL AS BIGINT) + CAST(imdb_score IS NULL AS BIGINT) + CAST(aspect_ratio IS NULL AS BIGINT) + CAST(movie_facebook_likes IS NULL AS BIGINT)) AS missing_cells, count(*) - (SELECT count(*) FROM (SELECT DISTINCT color, director_name, num_critic_for_reviews, duration, director_facebook_likes, actor_3_facebook_likes, actor_2_name, actor_1_facebook_likes, gross, genres, actor_1_name, movie_title, num_voted_users, cast_total_facebook_likes, actor_3_name, facenumber_in_poster, plot_keywords, movie_imdb_link, num_user_for_reviews, language, country, content_rating, budget, title_year, actor_2_facebook_likes, imdb_score, aspect_ratio, movie_facebook_likes FROM movie_catalog)) AS duplicate_rows FROM movie_catalog
