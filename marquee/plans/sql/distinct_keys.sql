-- distinct_keys: see marquee.plans.queries.distinct_keys
SELECT DISTINCT unique_key FROM movie_catalog WHERE unique_key IS NOT NULL
