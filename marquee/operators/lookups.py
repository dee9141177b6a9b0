"""The movie lookup service's answers, computed as Spark jobs.

Two routes: a list of the first N movies by id, and the first movie (lowest
id) whose lower-cased title matches ``'%' || lower(text) || '%'``, where
'%' and '_' in the text are wildcards and every other character (a backslash
included) is literal.

Answering a whole log of title requests is a pattern join: every distinct
search text against every title. It is done without pairing texts with
titles: each title is cut into the substrings that may be search texts, and
a text meets only the first title with an equal substring. Only texts with
wildcards inside are checked as patterns, against the titles that hold their
longest literal part. Repeated texts are answered once, and equal titles are
cut once, for the lowest id among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import like_contains_regex
from marquee.operators.clean import spread
from marquee.operators.positions import with_position
from marquee.sources.storage import checkpointed
from marquee.schema import STORED_COLUMN_NAMES

DEFAULT_LIST_LIMIT = 15
# Characters of a search text by which the places are found where it may stand.
START = 3
# A text with wildcards whose longest part is in more titles than this scans them by id window.
HEAVY_POSTINGS = 10_000
# Bits that say which substrings may be search texts; a shared bit costs time, never an answer.
MARKS = 2**24
NOT_FOUND_BODY = '{"detail":"Movie not found."}'


def title_matches(title: Column, text: Column) -> Column:
    """True when lower(title) LIKE '%' || lower(text) || '%' (wildcards active)."""
    lt, pattern = F.lower(title), F.lower(text)
    wild = pattern.contains("%") | pattern.contains("_")
    return F.when(wild, F.regexp_like(lt, like_contains_regex(pattern))).otherwise(
        F.instr(lt, pattern) > 0
    )


def title_search(movies: DataFrame, text: str, limit: int = 1) -> DataFrame:
    """The ``limit`` lowest-id rows whose title matches ``text``; none if nothing does."""
    return movies.where(title_matches(F.col("movie_title"), F.lit(text))).orderBy("id").limit(limit)


def find_movies(movies: DataFrame, title: str | None = None, director: str | None = None) -> DataFrame:
    """All rows whose title and director match the texts given; a text left out restricts nothing."""
    for column, text in (("movie_title", title), ("director_name", director)):
        if text is not None:
            movies = movies.where(title_matches(F.col(column), F.lit(text)))
    return movies


def _search_texts(texts: DataFrame) -> DataFrame:
    """Distinct non-NULL texts with their pattern and its longest literal part ('' if all are wildcards).

    A '%' at either end restricts nothing, so the pattern goes without it.
    """
    literals = F.transform(
        F.split("pattern", "[%_]", -1), lambda s: F.struct(F.length(s).alias("size"), s.alias("part")))
    return (
        texts.select("text").where(F.col("text").isNotNull()).distinct()
        .withColumn("pattern", F.btrim(F.lower("text"), F.lit("%")))
        .withColumn("part", F.array_max(literals)["part"])
    )


def _places(parts: DataFrame, titled: DataFrame) -> DataFrame:
    """(part, id, lt) for every place where a title holds one of the non-empty ``parts``, and for some other cuts.

    A part can only stand where its first ``START`` characters do, and these
    beginnings are few however many parts there are. They say where to cut a
    title and at which lengths, so a title gives at most its own substrings
    and is never paired with single texts. Joining on ``part`` drops the cuts
    that are no part.
    """
    # Beginnings meet by their hashes, far faster than as texts; one that two share only adds cuts.
    begin = F.xxhash64(F.substring("part", 1, START)).alias("start")
    starts = parts.select(begin, F.length("part").alias("size")).groupBy("start").agg(F.collect_set("size").alias("sizes"))
    positions = titled.where("lt != ''").select(
        "id", "lt", F.length("lt").alias("chars"), F.explode(F.sequence(F.lit(1), F.length("lt"))).alias("at"))
    # A start shorter than START is a whole part, so each length is looked up.
    begins = positions.select("*", F.explode(F.array(*map(F.lit, range(1, START + 1)))).alias("n")).withColumn(
        "start", F.xxhash64(F.substring("lt", F.col("at"), F.col("n"))))
    cuts = begins.join(F.broadcast(starts), "start").select("id", "lt", "chars", "at", F.explode("sizes").alias("size"))
    return cuts.where(F.col("at") + F.col("size") <= F.col("chars") + 1).select(
        F.substring("lt", F.col("at"), F.col("size")).alias("part"), "id", "lt")


def _likely_parts(cuts: DataFrame, parts: DataFrame) -> DataFrame:
    """The ``cuts`` that are one of the ``parts``, and few others.

    Each part sets one of ``MARKS`` bits, so this table stays small however
    many parts there are. Most cuts are no part and go before any shuffle.
    """
    def marked(frame: DataFrame) -> DataFrame:
        mark = F.pmod(F.xxhash64("part"), F.lit(MARKS))
        return frame.withColumn("mark", mark).withColumns(
            {"place": F.shiftright("mark", 6), "bit": F.expr("shiftleft(1L, cast(mark % 64 AS int))")})

    places = marked(parts).groupBy("place").agg(F.bit_or("bit").alias("bits"))
    return marked(cuts).join(F.broadcast(places), "place").where("bits & bit != 0").select(cuts.columns)


def resolve_titles(texts: DataFrame, movies: DataFrame) -> DataFrame:
    """(text, movie_id) for each distinct non-NULL text: lowest matching id or NULL."""
    spark = movies.sparkSession
    searched = checkpointed(spark, _search_texts(texts))
    titles = movies.where(F.col("movie_title").isNotNull()).groupBy(F.lower("movie_title").alias("lt"))
    titled = spread(checkpointed(spark, titles.agg(F.min("id").alias("id"))), ("id",))
    parts = searched.select("part").where("part != ''").distinct()
    held = _likely_parts(_places(parts, titled), parts).groupBy("part").agg(F.min("id").alias("movie_id"), F.count(F.lit(1)).alias("freq"))
    # Every part that some title holds, with the first such title.
    first = checkpointed(spark, parts.join(held, "part"))

    literal = searched.where("part != '' AND pattern = part").join(first, "part", "left").select("text", "movie_id")
    mixed = searched.where("part != '' AND pattern != part")
    candidates = checkpointed(spark, mixed.join(first.select("part", "freq"), "part"))
    light = candidates.where(F.col("freq") <= HEAVY_POSTINGS).drop("freq")
    heavy = candidates.where(F.col("freq") > HEAVY_POSTINGS).drop("freq")
    found = [] if light.isEmpty() else [_first_match(light, titled)]
    if not heavy.isEmpty():
        found += _first_match_by_id_windows(heavy, titled)
    answers = mixed.select("text", F.lit(None).cast("bigint").alias("movie_id"))
    for matches in found:
        answers = answers.unionByName(matches)
    wild_only = searched.where("part = ''").select("text", F.length(F.replace("pattern", F.lit("%"))).alias("min_len"))
    return literal.unionByName(answers.groupBy("text").agg(F.min("movie_id").alias("movie_id"))).unionByName(
        _wildcard_answers(wild_only, titled))


def _first_match(patterns: DataFrame, titled: DataFrame) -> DataFrame:
    """Lowest matching id per text of ``patterns`` (text, pattern, part), among the titles that hold its part."""
    places = _places(patterns.select("part"), titled)
    return (
        places.join(patterns, "part")
        .where(F.regexp_like("lt", like_contains_regex(F.col("pattern"))))
        .groupBy("text")
        .agg(F.min("id").alias("movie_id"))
    )


def _first_match_by_id_windows(pending: DataFrame, titled: DataFrame, first_window: int = 4096) -> list[DataFrame]:
    """First matches of texts with wildcards whose longest part is in very many titles.

    The titles are scanned in growing id windows (up to w, up to 5w, ...); a
    text stops at the first window holding a match, which holds its lowest
    matching id. A text that matches early costs a few windows, not the whole
    table. The number of rounds grows with the logarithm of the highest id.
    """
    spark = pending.sparkSession
    top = titled.agg(F.max("id")).first()[0]
    results = []
    lo, width = None, first_window
    while True:
        hi = width if lo is None else lo + width
        window = titled.where((F.col("id") < hi) if lo is None else (F.col("id") >= lo) & (F.col("id") < hi))
        found = checkpointed(spark, _first_match(pending, window))
        results.append(found)
        pending = checkpointed(spark, pending.join(found, "text", "left_anti"))
        if hi > top or pending.isEmpty():
            return results
        lo, width = hi, width * 4


def _wildcard_answers(wild_only: DataFrame, titled: DataFrame) -> DataFrame:
    """Texts made only of wildcards: the first title with at least as many characters as '_'s.

    Titles are reduced to the lowest id per title length, texts to distinct
    minimum lengths; a suffix minimum over that short list of lengths answers
    every text without pairing texts with titles.
    """
    by_len = titled.groupBy(F.length("lt").alias("len")).agg(F.min("id").alias("first_id"))
    needs = wild_only.select(F.col("min_len").alias("len")).distinct()
    marks = by_len.select("len", "first_id", F.lit(0).alias("is_need")).unionByName(
        needs.select("len", F.lit(None).cast("bigint").alias("first_id"), F.lit(1).alias("is_need"))
    )
    longer = Window.orderBy(F.desc("len"), F.asc("is_need")).rowsBetween(Window.unboundedPreceding, 0)
    suffix = marks.withColumn("movie_id", F.min("first_id").over(longer)).where(F.col("is_need") == 1)
    return wild_only.join(suffix.select(F.col("len").alias("min_len"), "movie_id"), "min_len", "left").select(
        "text", "movie_id"
    )


def serve_title_lookups(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Per 'title' request: the id the service returns (NULL when none) and found."""
    title_requests = requests.where(F.col("route") == "title").select(
        "request_id", F.col("title_param").alias("text")
    )
    answers = resolve_titles(title_requests, movies)
    return title_requests.join(answers, "text", "left").select(
        "request_id",
        F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("movie_id").isNotNull().alias("found"),
    )


def list_limits(requests: DataFrame, default: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    return requests.where(F.col("route") == "list").select(
        "request_id", F.coalesce(F.col("limit_param"), F.lit(default)).alias("limit")
    )


TOP_K_LIMIT = 10_000


def serve_movie_lists(requests: DataFrame, movies: DataFrame, default: int = DEFAULT_LIST_LIMIT) -> DataFrame:
    """Per 'list' request: how many movies it returns and the highest id among them.

    The n-th lowest id for every requested n comes from a distributed top-k
    (each task keeps its n lowest ids) when the largest n is at most
    ``TOP_K_LIMIT``; beyond that, from id positions computed with range
    partitioning. Only the positions some request asks for are joined.
    """
    limits = list_limits(requests, default)
    total = movies.select(F.count(F.lit(1))).scalar()
    n_returned = F.when(F.col("limit") < 0, total).otherwise(F.least(F.col("limit"), total))
    asked = limits.withColumn("n_returned", n_returned.cast("bigint"))
    wanted = asked.select(F.col("n_returned").alias("position")).where(F.col("position") > 0).distinct()
    largest = wanted.agg(F.max("position")).first()[0] or 0
    ids = movies.select("id")
    if largest <= TOP_K_LIMIT:
        first = ids.orderBy("id").limit(largest)
        # At most TOP_K_LIMIT rows: numbering them in one partition is bounded.
        positions = first.select("id", F.row_number().over(Window.orderBy("id")).cast("bigint").alias("position"))
    else:
        positions = with_position(ids, ["id"])
    positions = positions.join(wanted, "position", "left_semi")
    return asked.join(positions, asked["n_returned"] == positions["position"], "left").select(
        "request_id", "n_returned", F.col("id").alias("last_id")
    )


def movie_record(movies: DataFrame) -> Column:
    """JSON object of the 30 stored columns; NULL values are written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in STORED_COLUMN_NAMES]), {"ignoreNullFields": "false"})


def lookup_responses(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Per 'title' request: HTTP status and JSON body (the record, or not found)."""
    served = checkpointed(movies.sparkSession, serve_title_lookups(requests, movies))
    answered = served.select(F.col("movie_id").alias("id")).distinct()
    # Only movies that some request finds are written as records.
    returned = movies.join(answered, "id", "left_semi")
    records = returned.select(F.col("id").alias("movie_id"), movie_record(returned).alias("record"))
    return served.join(records, "movie_id", "left").select(
        "request_id",
        F.when(F.col("found"), F.lit(200)).otherwise(F.lit(404)).cast("int").alias("status"),
        F.when(F.col("found"), F.col("record")).otherwise(F.lit(NOT_FOUND_BODY)).alias("body"),
    )
