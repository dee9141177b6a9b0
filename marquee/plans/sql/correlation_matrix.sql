-- correlation_matrix: see marquee.plans.queries.correlation_matrix
SELECT * FROM (SELECT 'budget' AS col_a, 'budget' AS col_b, CASE WHEN regr_sxx(budget, budget) > 0 AND regr_syy(budget, budget) > 0 THEN regr_sxy(budget, budget) / sqrt(regr_sxx(budget, budget) * regr_syy(budget, budget)) END AS corr FROM movie_catalog
UNION ALL SELECT 'budget' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, budget) > 0 AND regr_syy(gross, budget) > 0 THEN regr_sxy(gross, budget) / sqrt(regr_sxx(gross, budget) * regr_syy(gross, budget)) END AS corr FROM movie_catalog
UNION ALL SELECT 'budget' AS col_a, 'imdb_score' AS col_b, CASE WHEN regr_sxx(imdb_score, budget) > 0 AND regr_syy(imdb_score, budget) > 0 THEN regr_sxy(imdb_score, budget) / sqrt(regr_sxx(imdb_score, budget) * regr_syy(imdb_score, budget)) END AS corr FROM movie_catalog
UNION ALL SELECT 'gross' AS col_a, 'budget' AS col_b, CASE WHEN regr_sxx(budget, gross) > 0 AND regr_syy(budget, gross) > 0 THEN regr_sxy(budget, gross) / sqrt(regr_sxx(budget, gross) * regr_syy(budget, gross)) END AS corr FROM movie_catalog
UNION ALL SELECT 'gross' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, gross) > 0 AND regr_syy(gross, gross) > 0 THEN regr_sxy(gross, gross) / sqrt(regr_sxx(gross, gross) * regr_syy(gross, gross)) END AS corr FROM movie_catalog
UNION ALL SELECT 'gross' AS col_a, 'imdb_score' AS col_b, CASE WHEN regr_sxx(imdb_score, gross) > 0 AND regr_syy(imdb_score, gross) > 0 THEN regr_sxy(imdb_score, gross) / sqrt(regr_sxx(imdb_score, gross) * regr_syy(imdb_score, gross)) END AS corr FROM movie_catalog
UNION ALL SELECT 'imdb_score' AS col_a, 'budget' AS col_b, CASE WHEN regr_sxx(budget, imdb_score) > 0 AND regr_syy(budget, imdb_score) > 0 THEN regr_sxy(budget, imdb_score) / sqrt(regr_sxx(budget, imdb_score) * regr_syy(budget, imdb_score)) END AS corr FROM movie_catalog
UNION ALL SELECT 'imdb_score' AS col_a, 'gross' AS col_b, CASE WHEN regr_sxx(gross, imdb_score) > 0 AND regr_syy(gross, imdb_score) > 0 THEN regr_sxy(gross, imdb_score) / sqrt(regr_sxx(gross, imdb_score) * regr_syy(gross, imdb_score)) END AS corr FROM movie_catalog
UNION ALL SELECT 'imdb_score' AS col_a, 'imdb_score' AS col_b, CASE WHEN regr_sxx(imdb_score, imdb_score) > 0 AND regr_syy(imdb_score, imdb_score) > 0 THEN regr_sxy(imdb_score, imdb_score) / sqrt(regr_sxx(imdb_score, imdb_score) * regr_syy(imdb_score, imdb_score)) END AS corr FROM movie_catalog)
