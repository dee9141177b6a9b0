-- high_rated: see marquee.plans.queries.high_rated
SELECT id, movie_title, imdb_score FROM movie_catalog WHERE imdb_score > 8 ORDER BY imdb_score DESC
