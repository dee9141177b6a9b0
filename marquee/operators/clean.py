"""Header validation, typed extraction and cleaning of landed movie lines.

The landing data has one row per landed file (its header line as an array
of raw names) and one row per data line (every value raw text, under the
canonical column name; a column the file lacks is NULL). Extraction turns a
line into typed values; cleaning drops lines without a full identity and
zero-fills the money and score columns, as the batch ETL always did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import (
    double_from_number,
    is_missing_token,
    number_text,
    parse_double,
    parse_text,
    parse_whole,
    whole_from_number,
)
from marquee.functions.text import normalize_name
from marquee.schema import (
    DEFAULT_FILLS,
    KEY_COLUMNS,
    LINE_COLUMN_NAMES,
    MOVIE_COLUMN_NAMES,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    WHOLE_COLUMNS,
    ZERO_FILLED_COLUMNS,
)


def normalized_name_py(name: str) -> str:
    """Python twin of :func:`marquee.functions.text.normalize_name` for schema names."""
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename a DataFrame's columns: strip, lower-case, each space to '_'.

    Raises when two names collide after normalization; values are untouched.
    """
    names = [normalized_name_py(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ValueError(f"columns {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    return df.toDF(*names)


def header_names(files: DataFrame) -> DataFrame:
    """One row per raw header name of each file, with its normalized name.

    Columns: src_file, position (1-based), raw_name, column_name.
    """
    return files.select(
        "src_file", F.posexplode("header").alias("pos", "raw_name")
    ).select(
        "src_file",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name(F.col("raw_name")).alias("column_name"),
    )


def check_headers(
    files: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate each landed file's header.

    Columns: src_file, column_names (normalized, file order), missing_required
    (required names absent, in the given order), has_collision (two names
    normalize alike), valid, then any ``keep`` columns of ``files``. Works
    per file row: no shuffle.
    """
    names = F.transform("header", normalize_name)
    missing = F.filter(
        F.array(*[F.lit(r) for r in required]),
        lambda r: ~F.array_contains(F.col("column_names"), r),
    )
    return (
        files.select("src_file", names.alias("column_names"), *keep)
        .withColumn("missing_required", missing)
        .withColumn(
            "has_collision",
            F.size(F.array_distinct("column_names")) < F.size("column_names"),
        )
        .withColumn(
            "valid", (F.size("missing_required") == 0) & ~F.col("has_collision")
        )
    )


def header_mask(column_names: Column) -> Column:
    """One bit per canonical movie column, set when the header holds it."""
    bits = [
        F.when(F.array_contains(column_names, name), F.lit(1 << i)).otherwise(F.lit(0))
        for i, name in enumerate(MOVIE_COLUMN_NAMES)
    ]
    total = bits[0].cast("bigint")
    for b in bits[1:]:
        total = total + b
    return total


def spread(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Spread the rows over the cluster's cores when the input has fewer splits.

    Typing a line is CPU work; an input of a few large files would otherwise
    be typed by a few tasks. With many input splits (the usual case at scale)
    this adds nothing to the plan. Hashing on ``keys`` (when given) keeps the
    placement deterministic without the sort that round-robin needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def parse_lines(rows: DataFrame, files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed feed lines joined with what each file's header says.

    Output: src_file, src_line, the 28 typed movie columns, then landed_at and
    file_valid (header validation) for ordering and filtering, and any ``keep``
    columns of ``files``. A movie column absent from the file's normalized
    header is NULL.

    The file table contributes one row per file (landing time, validity and
    a bitmask of the columns its header holds), so the join adds three small
    values to each line. Each numeric value's number is extracted once, in a
    first projection, and typed in a second.
    """
    manifest = check_headers(files, keep=["landed_at", *keep]).select(
        "src_file", "landed_at", *keep, F.col("valid").alias("file_valid"),
        header_mask(F.col("column_names")).alias("_mask"),
    )
    joined = spread(rows, ("src_file", "src_line")).join(manifest, "src_file")
    present = {
        name: (F.col("_mask").bitwiseAND(F.lit(1 << i)) != 0)
        for i, name in enumerate(MOVIE_COLUMN_NAMES)
    }
    staged = joined.select(
        "src_file", F.col("src_line").cast("bigint").alias("src_line"), "landed_at", "file_valid", *keep,
        *[
            F.when(present[name], parse_text(F.col(name))).alias(name)
            for name in TEXT_COLUMNS
        ],
        *[
            F.when(present[name], number_text(F.col(name))).otherwise(F.lit("")).alias(name)
            for name in NUMERIC_COLUMNS
        ],
    )
    typed = []
    for name in MOVIE_COLUMN_NAMES:
        if name in TEXT_COLUMNS:
            typed.append(F.col(name))
        elif name in WHOLE_COLUMNS:
            typed.append(whole_from_number(F.col(name)).alias(name))
        else:
            typed.append(double_from_number(F.col(name)).alias(name))
    return staged.select("src_file", "src_line", *typed, "landed_at", "file_valid", *keep)


def extract_movies(lines: DataFrame) -> DataFrame:
    """The typed lines of every file, valid or not, in the 30 line columns."""
    return lines.select(*LINE_COLUMN_NAMES)


def drop_missing_keys(df: DataFrame, cols: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Keep rows whose critical columns are all non-NULL."""
    return df.dropna(how="any", subset=list(cols))


def fill_numeric(df: DataFrame, cols: Sequence[str] = ZERO_FILLED_COLUMNS) -> DataFrame:
    """Cast the listed columns to double and turn NULL into 0.0; no clamping."""
    absent = [c for c in cols if c not in df.columns]
    if absent:
        raise KeyError(f"columns to fill are absent: {', '.join(absent)}")
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols}
    return df.withColumns(filled)


def fill_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Fill NULLs from a per-column default map (gross 0, budget 0, rating 'Not Rated')."""
    defaults = DEFAULT_FILLS if defaults is None else defaults
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines of valid files with a full identity, money and score zero-filled.

    Keeps every extra column of ``lines`` (such as landed_at); nothing is
    trimmed, case-folded, deduplicated or clamped. Narrow: no shuffle.
    """
    valid = lines.where(F.col("file_valid"))
    return fill_numeric(drop_missing_keys(valid))


def clean_movies(lines: DataFrame) -> DataFrame:
    """The cleaned lines in the 30 line columns."""
    return clean_lines(lines).select(*LINE_COLUMN_NAMES)


def quarantine_missing_keys(lines: DataFrame, cols: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Lines of valid files dropped by cleaning, with the names of the missing keys."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (
        lines.where(F.col("file_valid"))
        .where(F.exists(F.array(*[F.col(c).isNull() for c in cols]), lambda b: b))
        .select("src_file", "src_line", *cols, missing.alias("missing"))
    )


def parse_failures(rows: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Raw numeric values that are neither a missing token nor a number.

    One row per (column_name, raw_value) with n, its line count. Works on the
    raw lines alone: unpivot, filter, then an aggregation with map-side combine.
    """
    long = rows.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                for c in cols
            ])
        )
    )
    raw = F.col("raw_value")
    unreadable = F.when(
        F.col("column_name").isin(WHOLE_COLUMNS), parse_whole(raw).isNull()
    ).otherwise(parse_double(raw).isNull())
    failed = raw.isNotNull() & ~is_missing_token(raw) & unreadable
    return long.where(failed).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("n")
    )
