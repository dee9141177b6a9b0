-- movie_count: see marquee.plans.queries.movie_count
SELECT count(*) AS movie_count FROM movie_catalog
