"""Types and profiles of text columns that come without a schema.

A field exactly equal to a missing-value token is missing. The type of a column is
the narrowest that holds all its other fields: whole numbers, numbers or text. It
is found as a maximum over the fields, so every task can work on its own share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import INTEGER_PATTERN, double_from_number, is_missing_token, number_text, whole_from_number
from marquee.operators.clean import header_names
from marquee.schema import MOVIE_COLUMN_NAMES

#: Type names by breadth. A column without any value counts as numeric.
TYPES = ["double", "bigint", "double", "string"]


def breadth(raw: Column, number: Column) -> Column:
    """0 for a missing field, 1 for a whole number of 64 bits, 2 for another number, 3 for text.

    ``number`` is :func:`number_text` of ``raw``.
    """
    return (
        F.when(raw.isNull() | is_missing_token(raw), 0)
        .when(number.rlike(INTEGER_PATTERN) & number.try_cast("bigint").isNotNull(), 1)
        .when(number != "", 2)
        .otherwise(3))


def _staged(df: DataFrame, *keep: str) -> DataFrame:
    """Each column's breadth, the number in a field being read once."""
    columns = [c for c in df.columns if c not in keep]
    numbers = df.select("*", *[number_text(F.col(c)).alias(f"{c} number") for c in columns])
    return numbers.select(*keep, *[breadth(F.col(c), F.col(f"{c} number")).alias(c) for c in columns])


def infer_types(df: DataFrame) -> dict[str, str]:
    """The type of each column of a frame of text columns, from all of its rows in one aggregation."""
    if not df.columns:
        return {}
    positions = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    widest = _staged(positions).agg(*[F.max(c).alias(c) for c in positions.columns]).first()
    return {name: TYPES[found or 0] for name, found in zip(df.columns, widest, strict=True)}


def feed_schemas(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The type each landed file gives to each element of its header.

    Columns: src_file, position (1-based), column_name (normalized), inferred_type,
    n_missing. A name that is no movie column has only missing fields. Files
    are aggregated within each task first, so a huge file costs one row per task.
    """
    breadths = _staged(rows.select("src_file", *MOVIE_COLUMN_NAMES), "src_file")
    per_file = breadths.groupBy("src_file").agg(
        F.count("*").alias("n_lines"),
        *[F.struct(F.max(c).alias("widest"), F.count_if(F.col(c) == 0).alias("n_missing")).alias(c) for c in MOVIE_COLUMN_NAMES])
    found = F.element_at(
        F.create_map(*[x for c in MOVIE_COLUMN_NAMES for x in (F.lit(c), F.col(c))]), F.col("column_name"))
    types = F.array(*[F.lit(t) for t in TYPES])
    return (
        header_names(files).join(per_file, "src_file", "left").withColumn("found", found)
        .select("src_file", "position", "column_name",
                F.get(types, F.coalesce("found.widest", F.lit(0))).alias("inferred_type"),
                F.coalesce("found.n_missing", "n_lines", F.lit(0)).cast("bigint").alias("n_missing")))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Kind, completeness, cardinality and range of each column of a frame of text columns.

    Columns: column_name, kind ('number' when every value is one, else 'text', NULL
    without values), n_missing, n_distinct (numbers compared as numbers, text
    exactly), top_n (occurrences of the most frequent value), and mean, min_value
    and max_value of number columns. Equal fields are counted within each task
    first; everything else is worked out from those counts, so ``df`` is read once.
    """
    spark, names = df.sparkSession, df.columns
    columns = spark.createDataFrame(list(enumerate(names)), "at int, column_name string")
    if not names:
        return columns.selectExpr("column_name", "'' kind", "0L n_missing", "0L n_distinct", "0L top_n", "0D mean", "0D min_value", "0D max_value")
    fields = df.toDF(*[f"c{i}" for i in range(len(names))]).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("at"), F.col(f"c{i}").alias("raw")) for i in range(len(names))])))
    counted = fields.groupBy("at", "raw").agg(F.count("*").alias("n")).select(
        "at", "n", (F.col("raw").isNull() | is_missing_token(F.col("raw"))).alias("missing"), number_text(F.col("raw")).alias("number"))
    # Only all values of a column tell whether it is text, so both counts are kept. Missing fields share the value '', texts share NULL.
    same_number = F.coalesce(whole_from_number(F.col("number")).cast("string"), double_from_number(F.col("number")).cast("string"))
    values = counted.groupBy("at", F.when(F.col("missing"), "").otherwise(same_number).alias("value")).agg(
        F.sum("n").alias("n"), F.count("*").alias("n_texts"), F.max("n").alias("top_text"), F.max(double_from_number(F.col("number"))).alias("number"))
    missing, is_number = F.col("value").eqNullSafe(""), F.col("number").isNotNull()
    shape = values.groupBy("at").agg(
        F.sum(F.when(missing, F.col("n"))).alias("n_missing"), F.bool_and(F.when(~missing, is_number)).alias("numeric"),
        F.sum(F.when(~missing, F.col("n_texts"))).alias("n_texts"), F.max(F.when(~missing, F.col("top_text"))).alias("top_text"),
        F.count("number").alias("n_numbers"), F.max(F.when(is_number, F.col("n"))).alias("top_number"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(is_number, F.col("n")))).alias("mean"),
        F.min("number").alias("min_value"), F.max("number").alias("max_value"))
    numeric = F.col("numeric")
    return columns.join(shape, "at", "left").select(
        "column_name", F.when(numeric, "number").when(~numeric, "text").alias("kind"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce(F.when(numeric, F.col("n_numbers")).otherwise(F.col("n_texts")), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.when(numeric, F.col("top_number")).otherwise(F.col("top_text")), F.lit(0)).cast("bigint").alias("top_n"),
        *[F.when(numeric, F.col(c)).alias(c) for c in ("mean", "min_value", "max_value")])
