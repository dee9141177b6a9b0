-- genre_year_counts: see marquee.plans.queries.genre_year_counts
SELECT coalesce(split_part(genres, '|', 1), 'unknown') AS main_genre, title_year, count(*) AS movie_count FROM movie_catalog WHERE title_year IS NOT NULL GROUP BY 1, 2
