-- with_main_genre: see marquee.plans.queries.with_main_genre
SELECT id, coalesce(split_part(genres, '|', 1), 'unknown') AS main_genre FROM movie_catalog
