"""Column lists and types of the movie data model.

The stored movie table has 30 columns: a generated ``id``, the 28 movie
columns of the CSV feed, and ``unique_key``, the movie's identity text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 movie columns in stored (and canonical CSV) order, with their types.
MOVIE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("color", T.StringType()),
    ("director_name", T.StringType()),
    ("num_critic_for_reviews", T.LongType()),
    ("duration", T.DoubleType()),
    ("director_facebook_likes", T.LongType()),
    ("actor_3_facebook_likes", T.LongType()),
    ("actor_2_name", T.StringType()),
    ("actor_1_facebook_likes", T.LongType()),
    ("gross", T.DoubleType()),
    ("genres", T.StringType()),
    ("actor_1_name", T.StringType()),
    ("movie_title", T.StringType()),
    ("num_voted_users", T.LongType()),
    ("cast_total_facebook_likes", T.LongType()),
    ("actor_3_name", T.StringType()),
    ("facenumber_in_poster", T.LongType()),
    ("plot_keywords", T.StringType()),
    ("movie_imdb_link", T.StringType()),
    ("num_user_for_reviews", T.LongType()),
    ("language", T.StringType()),
    ("country", T.StringType()),
    ("content_rating", T.StringType()),
    ("budget", T.DoubleType()),
    ("title_year", T.LongType()),
    ("actor_2_facebook_likes", T.LongType()),
    ("imdb_score", T.DoubleType()),
    ("aspect_ratio", T.DoubleType()),
    ("movie_facebook_likes", T.LongType()),
]

MOVIE_COLUMN_NAMES: list[str] = [name for name, _ in MOVIE_COLUMNS]
MOVIE_TYPES: dict[str, T.DataType] = dict(MOVIE_COLUMNS)

TEXT_COLUMNS: list[str] = [n for n, t in MOVIE_COLUMNS if isinstance(t, T.StringType)]
WHOLE_COLUMNS: list[str] = [n for n, t in MOVIE_COLUMNS if isinstance(t, T.LongType)]
DECIMAL_COLUMNS: list[str] = [n for n, t in MOVIE_COLUMNS if isinstance(t, T.DoubleType)]
NUMERIC_COLUMNS: list[str] = [n for n in MOVIE_COLUMN_NAMES if n not in TEXT_COLUMNS]

# The stored table: id, the 28 movie columns, unique_key.
STORED_COLUMN_NAMES: list[str] = ["id", *MOVIE_COLUMN_NAMES, "unique_key"]
STORED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(n, t) for n, t in MOVIE_COLUMNS]
    + [T.StructField("unique_key", T.StringType())]
)

# Typed feed lines: where each line came from, then the 28 movie columns.
LINE_COLUMN_NAMES: list[str] = ["src_file", "src_line", *MOVIE_COLUMN_NAMES]
MOVIE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MOVIE_COLUMNS])
RAW_MOVIE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in MOVIE_COLUMN_NAMES])

# Columns every landed file must carry (in the order they are reported).
REQUIRED_COLUMNS: list[str] = [
    "movie_title", "title_year", "director_name", "budget", "gross", "imdb_score",
]
# A movie's identity; a line missing any of these is dropped by cleaning.
KEY_COLUMNS: list[str] = ["movie_title", "title_year", "director_name"]
# Columns whose missing values cleaning turns into 0.0.
ZERO_FILLED_COLUMNS: list[str] = ["budget", "gross", "imdb_score"]

# Text that a CSV reader of the feed treats as a missing value in any column
# (the default NA tokens of the pandas CSV parser the feed was written for).
MISSING_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Default per-column fill map of the opt-in default filling step.
DEFAULT_FILLS: dict[str, object] = {"gross": 0.0, "budget": 0.0, "content_rating": "Not Rated"}
