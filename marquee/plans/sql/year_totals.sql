-- year_totals: see marquee.plans.queries.year_totals
SELECT title_year, count(*) AS movie_count, count(*) AS cume_movies FROM movie_catalog WHERE title_year IS NOT NULL GROUP BY title_year ORDER BY title_year
