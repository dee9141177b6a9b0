-- avg_score_by_genre: see marquee.plans.queries.avg_score_by_genre
SELECT coalesce(split_part(genres, '|', 1), 'unknown') AS main_genre, avg(imdb_score) AS avg_score FROM movie_catalog GROUP BY 1 ORDER BY avg_score DESC
