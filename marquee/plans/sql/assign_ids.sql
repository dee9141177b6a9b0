-- assign_ids: see marquee.plans.queries.assign_ids
WITH files AS (
  SELECT src_file, landed_at, batch_date,
         list_transform(header, lambda x: replace(lower(regexp_replace(x, '^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')), ' ', '_')) AS column_names
  FROM feed_files
), checked AS (
  SELECT *,
         list_filter(['movie_title', 'title_year', 'director_name', 'budget', 'gross', 'imdb_score'], lambda r: NOT list_contains(column_names, r)) AS missing_required,
         len(list_distinct(column_names)) < len(column_names) AS has_collision
  FROM files
), lines AS (
  SELECT r.src_file, r.src_line,
    CASE WHEN list_contains(f.column_names, 'color') AND r.color NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.color END AS color,
    CASE WHEN list_contains(f.column_names, 'director_name') AND r.director_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.director_name END AS director_name,
    CASE WHEN list_contains(f.column_names, 'num_critic_for_reviews') AND r.num_critic_for_reviews NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.num_critic_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.num_critic_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.num_critic_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.num_critic_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.num_critic_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS num_critic_for_reviews,
    CASE WHEN list_contains(f.column_names, 'duration') AND r.duration NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN TRY_CAST(NULLIF(regexp_extract(r.duration, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS duration,
    CASE WHEN list_contains(f.column_names, 'director_facebook_likes') AND r.director_facebook_likes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.director_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.director_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.director_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.director_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.director_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS director_facebook_likes,
    CASE WHEN list_contains(f.column_names, 'actor_3_facebook_likes') AND r.actor_3_facebook_likes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.actor_3_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.actor_3_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.actor_3_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.actor_3_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.actor_3_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS actor_3_facebook_likes,
    CASE WHEN list_contains(f.column_names, 'actor_2_name') AND r.actor_2_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.actor_2_name END AS actor_2_name,
    CASE WHEN list_contains(f.column_names, 'actor_1_facebook_likes') AND r.actor_1_facebook_likes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.actor_1_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.actor_1_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.actor_1_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.actor_1_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.actor_1_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS actor_1_facebook_likes,
    CASE WHEN list_contains(f.column_names, 'gross') AND r.gross NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN TRY_CAST(NULLIF(regexp_extract(r.gross, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS gross,
    CASE WHEN list_contains(f.column_names, 'genres') AND r.genres NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.genres END AS genres,
    CASE WHEN list_contains(f.column_names, 'actor_1_name') AND r.actor_1_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.actor_1_name END AS actor_1_name,
    CASE WHEN list_contains(f.column_names, 'movie_title') AND r.movie_title NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.movie_title END AS movie_title,
    CASE WHEN list_contains(f.column_names, 'num_voted_users') AND r.num_voted_users NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.num_voted_users, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.num_voted_users, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.num_voted_users, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.num_voted_users, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.num_voted_users, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS num_voted_users,
    CASE WHEN list_contains(f.column_names, 'cast_total_facebook_likes') AND r.cast_total_facebook_likes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.cast_total_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.cast_total_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.cast_total_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.cast_total_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.cast_total_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS cast_total_facebook_likes,
    CASE WHEN list_contains(f.column_names, 'actor_3_name') AND r.actor_3_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.actor_3_name END AS actor_3_name,
    CASE WHEN list_contains(f.column_names, 'facenumber_in_poster') AND r.facenumber_in_poster NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.facenumber_in_poster, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.facenumber_in_poster, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.facenumber_in_poster, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.facenumber_in_poster, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.facenumber_in_poster, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS facenumber_in_poster,
    CASE WHEN list_contains(f.column_names, 'plot_keywords') AND r.plot_keywords NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.plot_keywords END AS plot_keywords,
    CASE WHEN list_contains(f.column_names, 'movie_imdb_link') AND r.movie_imdb_link NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.movie_imdb_link END AS movie_imdb_link,
    CASE WHEN list_contains(f.column_names, 'num_user_for_reviews') AND r.num_user_for_reviews NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.num_user_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.num_user_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.num_user_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.num_user_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.num_user_for_reviews, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS num_user_for_reviews,
    CASE WHEN list_contains(f.column_names, 'language') AND r.language NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.language END AS language,
    CASE WHEN list_contains(f.column_names, 'country') AND r.country NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.country END AS country,
    CASE WHEN list_contains(f.column_names, 'content_rating') AND r.content_rating NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN r.content_rating END AS content_rating,
    CASE WHEN list_contains(f.column_names, 'budget') AND r.budget NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN TRY_CAST(NULLIF(regexp_extract(r.budget, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS budget,
    CASE WHEN list_contains(f.column_names, 'title_year') AND r.title_year NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.title_year, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.title_year, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.title_year, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.title_year, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.title_year, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS title_year,
    CASE WHEN list_contains(f.column_names, 'actor_2_facebook_likes') AND r.actor_2_facebook_likes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.actor_2_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.actor_2_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.actor_2_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.actor_2_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.actor_2_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS actor_2_facebook_likes,
    CASE WHEN list_contains(f.column_names, 'imdb_score') AND r.imdb_score NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN TRY_CAST(NULLIF(regexp_extract(r.imdb_score, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS imdb_score,
    CASE WHEN list_contains(f.column_names, 'aspect_ratio') AND r.aspect_ratio NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN TRY_CAST(NULLIF(regexp_extract(r.aspect_ratio, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS aspect_ratio,
    CASE WHEN list_contains(f.column_names, 'movie_facebook_likes') AND r.movie_facebook_likes NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN CASE WHEN regexp_full_match(NULLIF(regexp_extract(r.movie_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), ''), '[+-]?\d+') THEN TRY_CAST(NULLIF(regexp_extract(r.movie_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS BIGINT) WHEN TRY_CAST(NULLIF(regexp_extract(r.movie_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) = floor(TRY_CAST(NULLIF(regexp_extract(r.movie_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN CAST(TRY_CAST(NULLIF(regexp_extract(r.movie_facebook_likes, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS BIGINT) END END AS movie_facebook_likes,
    f.landed_at,
    (len(f.missing_required) = 0 AND NOT f.has_collision) AS file_valid
  FROM feed_rows r JOIN checked f USING (src_file)
), clean AS (
  SELECT * REPLACE (coalesce(budget, 0.0) AS budget, coalesce(gross, 0.0) AS gross, coalesce(imdb_score, 0.0) AS imdb_score)
  FROM lines
  WHERE file_valid AND movie_title IS NOT NULL AND title_year IS NOT NULL AND director_name IS NOT NULL
), keyed AS (
  SELECT *, movie_title || '_' || CAST(title_year AS VARCHAR) || '.0' || '_' || director_name AS unique_key FROM clean
), firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY landed_at, src_file, src_line) AS rn FROM keyed
  ) WHERE rn = 1
), appended AS (
  SELECT k.*, (SELECT coalesce(max(id), 0) FROM movie_catalog)
              + row_number() OVER (ORDER BY landed_at, src_file, src_line) AS id
  FROM firsts k
  WHERE k.unique_key NOT IN (SELECT unique_key FROM movie_catalog WHERE unique_key IS NOT NULL)
)
SELECT unique_key, id FROM appended
