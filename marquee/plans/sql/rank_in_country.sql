-- rank_in_country: see marquee.plans.queries.rank_in_country
SELECT id, movie_title, country, imdb_score, rank() OVER (PARTITION BY country ORDER BY imdb_score DESC NULLS LAST) AS rank_in_country FROM movie_catalog WHERE country IS NOT NULL ORDER BY country, rank_in_country
