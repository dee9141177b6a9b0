-- profile_missing_patterns: see marquee.plans.queries.profile_missing_patterns
SELECT concat_ws(',', CASE WHEN color IS NULL THEN 'color' END, CASE WHEN director_name IS NULL THEN 'director_name' END, CASE WHEN num_critic_for_reviews IS NULL THEN 'num_critic_for_reviews' END, CASE WHEN duration IS NULL THEN 'duration' END, CASE WHEN director_facebook_likes IS NULL THEN 'director_facebook_likes' END, CASE WHEN actor_3_facebook_likes IS NULL THEN 'actor_3_facebook_likes' END, CASE WHEN actor_2_name IS NULL THEN 'actor_2_name' END, CASE WHEN actor_1_facebook_likes IS NULL THEN 'actor_1_facebook_likes' END, CASE WHEN gross IS NULL THEN 'gross' END, CASE WHEN genres IS NULL THEN 'genres' END, CASE WHEN actor_1_name IS NULL THEN 'actor_1_name' END, CASE WHEN movie_title IS NULL THEN 'movie_title' END, CASE WHEN num_voted_users IS NULL THEN 'num_voted_users' END, CASE WHEN cast_total_facebook_likes IS NULL THEN 'cast_total_facebook_likes' END, CASE WHEN actor_3_name IS NULL THEN 'actor_3_name' END, CASE WHEN facenumber_in_poster IS NULL THEN 'facenumber_in_poster' END, CASE WHEN plot_keywords IS NULL THEN 'plot_keywords' END, CASE WHEN movie_imdb_link IS NULL THEN 'movie_imdb_link' END, CASE WHEN num_user_for_reviews IS NULL THEN 'num_user_for_reviews' END, CASE WHEN language IS NULL THEN 'language' END, CASE WHEN country IS NULL THEN 'country' END, CASE WHEN content_rating IS NULL THEN 'content_rating' END, CASE WHEN budget IS NULL THEN 'budget' END, CASE WHEN title_year IS NULL THEN 'title_year' END, CASE WHEN actor_2_facebook_likes IS NULL THEN 'actor_2_facebook_likes' END, CASE WHEN imdb_score IS NULL THEN 'imdb_score' END, CASE WHEN aspect_ratio IS NULL THEN 'aspect_ratio' END, CASE WHEN movie_facebook_likes IS NULL THEN 'movie_facebook_likes' END) AS missing_columns, count(*) AS n FROM movie_catalog GROUP BY 1
