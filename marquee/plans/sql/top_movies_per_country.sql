-- top_movies_per_country: see marquee.plans.queries.top_movies_per_country
SELECT id, country, imdb_score, rank_in_country FROM (SELECT id, country, imdb_score, rank() OVER (PARTITION BY country ORDER BY imdb_score DESC NULLS LAST) AS rank_in_country FROM movie_catalog WHERE country IS NOT NULL) WHERE rank_in_country <= 3
