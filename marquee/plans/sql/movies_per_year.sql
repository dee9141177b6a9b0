-- movies_per_year: see marquee.plans.queries.movies_per_year
SELECT title_year, count(*) AS movie_count FROM movie_catalog WHERE title_year IS NOT NULL GROUP BY title_year ORDER BY title_year
