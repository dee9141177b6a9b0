-- titles_and_years: see marquee.plans.queries.titles_and_years
SELECT movie_title, title_year FROM movie_catalog
