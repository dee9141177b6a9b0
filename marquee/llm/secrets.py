"""Find credentials, linking the parts of multipart ones.

Strong forms (a named assignment, an access key id, a long hex string) count on
their own. An opaque string or an endpoint address is a weak candidate: it is
reported only where its complements stand nearby: an opaque string near an
account identifier, an endpoint near both an identifier and such a string or a
named assignment.
Everything runs in Spark's own expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import checkpointed


@dataclass(frozen=True)
class Part:
    """A pattern and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str  # a cheaper pattern that every text with a match contains


_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = (
    Part("assign", rf"(?i:password|passwd|secret|token|api_?key){_VALUE}", 1, 8,
         r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""),
    Part("access", r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12}"),
    Part("hex", r"[0-9a-f]{32,}", 0, 32, r"[0-9a-f]{32}"),
)
#: Identifiers are only evidence for the weak kinds and are not reported.
LINKED = (
    Part("identifier", rf"(?i:client_id|key_id|account|username|login){_VALUE}", 1, 4, ""),
    Part("key", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{24,}", 0, 24, ""),
    Part("endpoint", r"https?://[A-Za-z0-9._:/@-]+", 0, 12, ""),
)
_EVIDENCE = r"AKIA[A-Z0-9]{12}|(?i:client_id|key_id|account|username|login)[\"']?\x20*[:=]"
#: Code points between parts that still belong to one credential.
SCOPE = 300


def _matches(text: Column, part: Part) -> Column:
    """Per match: code points before it since the last match, its length, whether it counts."""
    whole = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group))
    found = F.zip_with(
        F.zip_with(F.split(text, part.pattern, -1), whole, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("len"))),
        value, lambda x, v: F.struct(F.lit(part.kind).alias("kind"), x["gap"].alias("gap"), x["len"].alias("len"),
                                     (F.length(v) >= part.least).alias("counts")))
    return F.filter(found, lambda x: x["len"].isNotNull())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per input row: `doc_id, n_assign, n_access, n_hex, base_sha256, spans`.

    `spans` lists `kind:start:end` (code points, end exclusive) by start, then
    kind, joined by commas: the strong kinds and the linked `key` and `endpoint`
    parts. `base_sha256` is the SHA-256 of that list for the strong kinds alone.
    Null and empty texts have no spans; null and repeated ids keep their rows.
    An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<kind:string,gap:int,len:int,counts:boolean>>")
    strong = [F.when(text.rlike(p.hint), _matches(text, p)).otherwise(none) for p in STRONG]
    linked = [F.when(text.rlike(_EVIDENCE), _matches(text, p)).otherwise(none) for p in LINKED]
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.concat(*strong, *linked).alias("parts"))
    rows = checkpointed(spark, rows.select(
        "doc_id", F.when(F.size("parts") > 0, F.sha2("text", 256)).alias("text_key"), "parts"))

    # Positions: equal texts are worked on once.
    parts = rows.where("text_key IS NOT NULL").dropDuplicates(["text_key"]).select("text_key", F.posexplode("parts").alias("i", "part"))
    so_far = Window.partitionBy("text_key", "part.kind").orderBy("i")
    end = F.sum(F.col("part.gap") + F.col("part.len")).over(so_far)
    placed = parts.select(
        "text_key", F.col("part.kind").alias("kind"), "part.counts", (end - F.col("part.len")).alias("start"), end.alias("end"),
    ).where("counts").drop("counts")
    placed = checkpointed(spark, placed)

    is_weak = F.col("kind").isin("key", "endpoint")
    identifiers = placed.where(F.col("kind").isin("access", "identifier"))
    keys = _near(placed.where("kind = 'key'"), identifiers, scope)
    endpoints = _near(_near(placed.where("kind = 'endpoint'"), identifiers, scope), keys.unionByName(placed.where("kind = 'assign'")), scope)
    reported = placed.where(~is_weak & (F.col("kind") != "identifier")).unionByName(keys).unionByName(endpoints)
    kinds = F.array(*(F.lit(p.kind) for p in STRONG + LINKED))
    reported = reported.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", F.array_position(kinds, F.col("kind")).alias("rank"), "kind", "end"))).alias("found"))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    found = F.coalesce("found", F.array())
    n_of = lambda kind: F.coalesce(F.size(F.filter("found", lambda x: x["kind"] == kind)), F.lit(0)).cast("long")
    base = F.filter("found", lambda x: x["rank"] <= len(STRONG))
    return rows.join(reported, "text_key", "left").select(
        "doc_id", *(n_of(p.kind).alias(f"n_{p.kind}") for p in STRONG),
        F.sha2(F.coalesce(listed(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("found")), F.lit("")).alias("spans"))


def _near(candidates: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The candidates with one of `others` in their text at most `scope` code points away.

    An interval join on blocks of `scope` code points, with each row in all blocks
    from its start to its end. Per block only the first start and the last end can
    decide, so a candidate meets one row for each block in its reach.
    """
    held = F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))
    blocks = others.withColumn("block", F.explode(held)).groupBy("text_key", "block").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    reach = F.sequence(F.floor(F.col("start") / scope) - 1, F.floor(F.col("end") / scope) + 1)
    meets = (F.col("last_end") >= F.col("start") - scope) & (F.col("first_start") <= F.col("end") + scope)
    return (
        candidates.withColumn("block", F.explode(reach)).join(blocks, ["text_key", "block"]).where(meets)
        .select(*candidates.columns).distinct())
