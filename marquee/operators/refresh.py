"""Bringing stored movies up to date, and giving every stored movie one row.

The feed re-sends movies with changed and with missing values. What counts for a
column is its latest known value: the one in the last line, in source order, that
has one. A 0.0 that cleaning would fill in for a missing amount is not known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.clean import fill_numeric
from marquee.operators.load import SOURCE_ORDER, assign_ids, new_rows, source_order, with_unique_key
from marquee.schema import KEY_COLUMNS, MOVIE_COLUMN_NAMES, STORED_COLUMN_NAMES
from marquee.sources.storage import shuffles_freed, written_once


def _latest_known(order: Column | None = None) -> list[Column]:
    """Per movie column, the value of the last line of a group, in ``order`` (default source order), that has one."""
    order = source_order() if order is None else order
    return [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in MOVIE_COLUMN_NAMES]


def latest_values(keyed: DataFrame, order: Column | None = None) -> DataFrame:
    """One row per unique_key: the latest known value of each movie column, and where its first line stands.

    ``keyed`` has typed lines before missing amounts are filled. The maxima are
    combined within each task, so a movie sent very often costs one row per task.
    Every column's maximum travels with its line's ``order``, so a short
    equivalent of the source order saves most of what is shuffled.
    """
    return keyed.groupBy("unique_key").agg(*_latest_known(order), F.min(source_order()).alias("first")).select(
        "unique_key", *MOVIE_COLUMN_NAMES, *[F.col("first")[c].alias(c) for c in SOURCE_ORDER])


def refreshed(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """All stored rows with their movie's latest known values; ``change`` is 'updated' where that changed any.

    Ids and keys stay. Rows whose key is NULL or not in ``latest`` stay as they are.
    """
    news = latest.select("unique_key", F.struct(*MOVIE_COLUMN_NAMES).alias("news"))
    merged = {c: F.coalesce(F.col("news")[c], F.col(c)) for c in MOVIE_COLUMN_NAMES}
    same = F.lit(True)
    for name, value in merged.items():
        same = same & value.eqNullSafe(F.col(name))
    return stored.join(news, "unique_key", "left").select(
        "id", *[value.alias(name) for name, value in merged.items()], "unique_key", F.when(~same, F.lit("updated")).alias("change"))


def unseen(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Movies not stored yet, with the ids an insert-only load would give them."""
    # Only keys and places are compared and numbered; the values join once the ids are known.
    ids = assign_ids(new_rows(latest.select("unique_key", *SOURCE_ORDER), stored), stored).select("unique_key", "id")
    added = fill_numeric(latest.join(ids, "unique_key"))
    return added.select(*STORED_COLUMN_NAMES, F.lit("appended").alias("change"))


def one_row_per_movie(stored: DataFrame, year_style: str = "float") -> DataFrame:
    """Stored rows with keys written anew; ``kept_id`` is the lowest id of the row's movie and ``change`` says what repair does.

    Rows without a title, year or director can't be identified: they keep their
    key and stay. Of the others that share a key, those with ``change``
    'surplus' are not needed; a row that stays is 'rekeyed' if its key changed.
    """
    known = F.lit(True)
    for c in KEY_COLUMNS:
        known = known & F.col(c).isNotNull()
    old = stored.withColumns({"old_key": F.col("unique_key"), "known": known})
    keyed = with_unique_key(old, year_style).withColumn("unique_key", F.when(F.col("known"), F.col("unique_key")).otherwise(F.col("old_key")))
    # Only movies stored more than once take part in the join.
    repeated = keyed.where("known").groupBy("unique_key").agg(F.min("id").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    marked = keyed.join(repeated.select("unique_key", "lowest", F.lit(True).alias("known")), ["unique_key", "known"], "left")
    kept = F.coalesce("lowest", "id")
    return marked.select(
        *STORED_COLUMN_NAMES, kept.alias("kept_id"),
        F.when(F.col("id") > kept, F.lit("surplus")).when(~F.col("unique_key").eqNullSafe(F.col("old_key")), F.lit("rekeyed")).alias("change"))


def history(keyed: DataFrame) -> DataFrame:
    """The versions of every movie: `unique_key, version, valid_from, valid_to`, then its values in that time.

    A version starts when a landing changes any latest known value; the first
    landing always starts one. Missing amounts count as 0.0. Lines that landed at
    the same time are combined within each task first, so a movie sent very often
    costs one row per landing, not one per line.
    """
    landings = keyed.groupBy("unique_key", "landed_at").agg(*_latest_known())
    by_time = Window.partitionBy("unique_key").orderBy("landed_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = fill_numeric(landings.select(
        "unique_key", "landed_at", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in MOVIE_COLUMN_NAMES]))
    state = F.struct(*MOVIE_COLUMN_NAMES)
    changed = states.withColumn("before", F.lag(state).over(by_time)).where(F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
    return changed.select(
        "unique_key", F.row_number().over(by_time).cast("bigint").alias("version"), F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"), *MOVIE_COLUMN_NAMES)


def without_files(stored: DataFrame, withdrawn: DataFrame, remaining: DataFrame) -> DataFrame:
    """Stored rows as they would be had the `withdrawn` files (`src_file`) never landed.

    `stored` names the file each row came from; rows without one stay as they
    are. A row from a withdrawn file takes the values of its movie's first line
    in `remaining` (cleaned lines with keys), keeping its id. ``change`` is then
    'changed', or 'resupplied' if the values are the same; without such a line
    it is 'removed'. Only rows from withdrawn files are looked up, and these are
    written once; all others pass through. The shuffle files of that step go at
    once, so neither frame should build on persisted ones.
    """
    faulty = stored.join(withdrawn, "src_file", "left_semi")
    values = F.struct(*MOVIE_COLUMN_NAMES)
    # Combined within each task, so a movie sent very often costs one row per task.
    first = remaining.groupBy("unique_key").agg(
        F.min_by(F.struct(values.alias("values"), "src_file", "landed_at"), source_order()).alias("news"))
    same = values.eqNullSafe(F.col("news.values"))
    news = faulty.join(first, "unique_key", "left").select(
        "id", *[F.when(F.col("news").isNotNull(), F.col("news.values")[c]).otherwise(F.col(c)).alias(c) for c in MOVIE_COLUMN_NAMES],
        "unique_key", *[F.coalesce(F.col("news")[c], F.col(c)).alias(c) for c in ("src_file", "landed_at")],
        F.when(F.col("news").isNull(), "removed").when(same, "resupplied").otherwise("changed").alias("change"))
    with shuffles_freed(stored.sparkSession):
        replaced = written_once(stored.sparkSession, news)
    untouched = stored.join(withdrawn, "src_file", "left_anti").withColumn("change", F.lit(None).cast("string"))
    return untouched.select(*replaced.columns).unionByName(replaced)
