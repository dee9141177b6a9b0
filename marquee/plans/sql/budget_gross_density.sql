-- budget_gross_density: see marquee.plans.queries.budget_gross_density
SELECT CAST(floor(4 * log10(budget)) AS BIGINT) AS budget_bin, CAST(floor(4 * log10(gross)) AS BIGINT) AS gross_bin, count(*) AS movie_count FROM movie_catalog WHERE budget > 0 AND gross > 0 GROUP BY 1, 2
