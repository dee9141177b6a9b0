-- year_running_total: see marquee.plans.queries.year_running_total
SELECT title_year, movie_count, sum(movie_count) OVER (ORDER BY title_year) AS cume_movies FROM (SELECT title_year, count(*) AS movie_count FROM movie_catalog WHERE title_year IS NOT NULL GROUP BY title_year) ORDER BY title_year
