"""Near-duplicate detection by MinHash with tensored banding.

A text's shingle set gets two small collections of band values, each made of a
few minhashes. The key of a table combines one value of either collection, so
t + t values serve t * t tables, and the number of minhashes grows with the
square root of the tables. Texts that share a key are candidates; every
candidate is confirmed on the full shingle sets before it counts as a link.

Texts with equal sets are one node. Of the nodes that share a key, two are drawn
by hash and the others are paired with these alone; each table draws anew. This is
done inside each task first, and only the drawn nodes go on to meet those of
other tasks, so a large group of near copies never gathers in one place and its
pairs are never listed.

That joins most near copies. An exact pass finds the links still missing between
the components so far. With shingles in one order, rarest first, two sets that are
alike enough share one of their early shingles, so only such pairs are confirmed.
Where very many texts hold a shingle, as in a template, alike sets must share a
second early one too, and on request (`together`) pairs of shingles are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.exact_dedup import decode, encode
from marquee.llm.words import mix, words_of
from marquee.sources.storage import checkpointed_step, shuffles_freed

#: Band values per collection and minhashes per value. A pair of similarity s is
#: missed by all tables with chance 2 * (1 - s**ROWS)**BANDS at most: 0.0006 at 0.8.
BANDS, ROWS = 8, 2
#: Nodes compared within a task before the drawn ones go on.
NODES_AT_ONCE = 20_000
_SEEDS = np.random.default_rng(11).integers(0, 2**64, 2 * BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_SET_BITS = np.uint64(2**48 - 1)
#: Counters for how common shingles are; a shared counter costs time, never a link.
COUNTERS = 2**20
#: How many lookups are worth one pair of texts that they spare.
WORTH = 4


def lower_ascii(column: str):
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(F.coalesce(F.col(column), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, hashes, bounds): the sorted distinct shingles of some consecutive texts.

    A text with fewer words than `size` has its whole word sequence as its only shingle.
    """
    for words in words_of(texts):
        hashes, bounds = words.hashes(), words.bounds
        sets = []
        run = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for j in range(size):
            run = mix(run + hashes[j : j + len(run)])
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= size:
                sets.append(np.unique(run[a : b - size + 1]))
            elif b > a:
                short = np.zeros(1, np.uint64)
                for h in hashes[a:b]:
                    short = mix(short + h)
                sets.append(mix(short + np.uint64(b - a)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield words.first, words.last, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def _node_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An id per set, equal for equal sets; 0 for an empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    return np.where(np.diff(bounds) > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]]), np.uint64(0)).view(np.int64)


def table_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """BANDS * BANDS keys for each set (none may be empty)."""
    values = np.zeros((2 * BANDS, len(bounds) - 1), np.uint64)
    for i, seed in enumerate(_SEEDS):
        least = np.minimum.reduceat((hashes ^ seed) * seed ^ (hashes >> np.uint64(29)) * _SEEDS[i - 1], bounds[:-1])
        values[i // ROWS] = mix(values[i // ROWS] + least)
    values = mix(values + np.arange(2 * BANDS, dtype=np.uint64)[:, None])
    return mix(values[:BANDS, None] * np.uint64(3) + values[None, BANDS:]).reshape(BANDS * BANDS, -1).T


def _find_sets(size: int):
    """Rows (doc_id, row, n_shingles, node, keys, near): `keys` only where the node
    is one of the two drawn in this task for that key, `near` the nodes it shares a key with here."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for first, last, hashes, bounds in shingle_sets(batch.column(2), size):
                nodes, sizes = _node_ids(hashes, bounds), np.diff(bounds)
                keys = np.zeros((last - first, BANDS * BANDS), np.uint64)
                if len(hashes):
                    keys[sizes > 0] = table_keys(hashes, np.append(bounds[:-1][sizes > 0], len(hashes)))
                held.append((batch.column(0)[first:last], batch.column(1)[first:last], sizes, nodes, keys))
                count += last - first
                if count >= NODES_AT_ONCE:
                    yield _compare(held)
                    held, count = [], 0
        if held:
            yield _compare(held)

    return find


def _compare(held: list[tuple]) -> pa.RecordBatch:
    ids, rows, sizes, nodes, keys = zip(*held, strict=True)
    sizes, nodes, keys = np.concatenate(sizes), np.concatenate(nodes), np.concatenate(keys)
    _, once = np.unique(nodes, return_index=True)
    once = once[sizes[once] > 0]  # one row per node, by rising node
    kept, pairs = np.zeros((len(once), keys.shape[1]), bool), []
    for table in range(keys.shape[1]):
        own = keys[once, table]
        order = np.lexsort((mix(nodes[once].view(np.uint64) ^ own), own))
        _, start, group, size = np.unique(own[order], return_index=True, return_inverse=True, return_counts=True)
        group = group[np.argsort(order)]
        for drawn in (order[start], order[start + size - 1]):
            kept[drawn, table] = True
            others = np.flatnonzero(drawn[group] != np.arange(len(once)))
            pairs.append(np.stack([others, drawn[group[others]]]))
    near = np.unique(np.concatenate(pairs, axis=1), axis=1)
    sent, linked = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
    sent[once] = kept.sum(1)
    linked[once] = np.bincount(near[0], minlength=len(once))
    order = np.argsort(once)  # the rows' own order
    per_key = [keys[once[i]][kept[i]] for i in order]
    starts = np.concatenate([[0], np.cumsum(np.bincount(near[0], minlength=len(once)))])
    per_near = [nodes[once[near[1][starts[i] : starts[i + 1]]]] for i in order]

    def lists(counts: np.ndarray, values: list[np.ndarray]) -> pa.Array:
        flat = np.concatenate([v.view(np.int64) for v in values]) if values else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(flat, pa.int64()))

    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays(ids), pa.concat_arrays(rows), pa.array(sizes, pa.int64()), pa.array(nodes), lists(sent, per_key), lists(linked, per_near)],
        ["doc_id", "row", "n_shingles", "node", "keys", "near"])


def _packed_sets(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, bounds in shingle_sets(batch.column(0), size):
                short = hashes & _SET_BITS
                sets = [encode(np.unique(short[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(_node_ids(hashes, bounds)), pa.array(sets, pa.binary())], ["node", "members"])

    return pack


def _confirm(percent: int):
    """Of pairs of nodes, the classes of those whose sets are alike enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, last, x = [], None, None
            for a, left, right in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != last:
                    last, x = a, decode(left.as_py())
                y = decode(right.as_py())
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            classes = pa.RecordBatch.from_arrays([batch.column("a_class"), batch.column("b_class")], ["a", "b"])
            yield classes.filter(pa.array(linked))

    return confirm


def _repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counters of the shingles that several sets of a batch hold."""
    for batch in batches:
        shingles, counts = np.unique(np.concatenate([decode(m) for m in batch.column(0).to_pylist()] or [np.zeros(0, np.uint64)]), return_counts=True)
        at = (shingles[counts > 1] % np.uint64(COUNTERS)).astype(np.int64)
        sums = np.bincount(at, counts[counts > 1])
        counters = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(counters), pa.array(sums[counters].astype(np.int64))], ["counter", "n"])


def _early_shingles(percent: int, common, together: int):
    """Per node, the first shingles, rarest first, of which any set that is alike enough has `together` early too."""

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, firsts = [], []
            for members in batch.column(1).to_pylist():
                shingles = decode(members)
                order = np.lexsort((shingles, common.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
                sizes.append(len(shingles))
                firsts.append(shingles[order[: len(shingles) * (100 - percent) // 100 + together]].view(np.int64))
            bounds = pa.array(np.cumsum([0, *map(len, firsts)]), pa.int32())
            flat = pa.array(np.concatenate([np.zeros(0, np.int64), *firsts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(bounds, flat)], ["node", "size", "early"])

    return early


def _pairs_apart(members: DataFrame, classed, percent: int, most_together: int) -> DataFrame:
    """All pairs of nodes in different classes that could be alike enough: `a, b, a_class, b_class`.

    A `key` stands for one or more early shingles of a set. `most` is what two sets
    can share if these are the first they share: them and all that follows.
    """
    spark = members.sparkSession
    with shuffles_freed(spark):
        counted = members.select("members").mapInArrow(_repeated_shingles, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    early = members.select("node", "members").mapInArrow(
        _early_shingles(percent, spark.sparkContext.broadcast(common), most_together), "node long, size long, early array<long>")
    early = checkpointed_step(spark, classed(early.withColumn("class", F.col("node")), "class"))

    def keyed(sets: DataFrame, before: int, *key: str) -> DataFrame:
        """Keys that add one more shingle to the `before` shingles of a key so far."""
        found = sets.select("node", "class", "size", *key, F.posexplode("early").alias("place", "shingle")).withColumn(
            "most", F.col("size") - F.col("place") + before).where(F.col("most") * 100 >= F.col("size") * percent)
        if key:
            found = found.where(F.col("place") > F.col("last"))
        return found.select("node", "class", "size", "most", F.col("place").alias("last"), F.xxhash64(*key[:1], "shingle").alias("key"))

    held, pairs = keyed(early, 0), []
    for together in range(1, most_together + 1):
        # Most keys are held by one class only. In the others the largest class is not paired with itself.
        later = F.col("size") * (100 - percent) / 100 + together - F.col("last")
        classes = held.groupBy("key", "class").agg(F.count("*").alias("n"), F.sum(later).alias("later")).groupBy("key").agg(
            F.count("*").alias("classes"), F.max(F.struct("n", "class")).alias("largest"), F.sum("n").alias("n"), F.sum("later").alias("later"))
        spared = WORTH * (F.col("n") * F.col("n") - F.col("largest.n") * F.col("largest.n"))
        held = checkpointed_step(spark, held.join(classes.where("classes > 1").select(
            "key", F.col("largest.class").alias("largest"), (F.lit(together < most_together) & (spared > F.col("later"))).alias("crowded")), "key"))
        pairs.append(_pairs(held.where("NOT crowded"), percent))
        crowded = held.where("crowded")
        if together == most_together or crowded.isEmpty():
            break
        held = keyed(early.select("node", "early").join(crowded, "node"), together, "key", "last")
    return reduce(DataFrame.unionByName, pairs).distinct()


def _pairs(held: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different classes that hold a key and could share enough."""
    held = held.withColumn("in_largest", F.col("class") == F.col("largest"))
    smaller = held.where(F.col("most") * (100 + percent) >= F.col("size") * (2 * percent)).withColumn(
        "meets", F.explode(F.when(F.col("in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    x, y = smaller.alias("x"), held.withColumn("meets", F.col("in_largest")).alias("y")
    possible = (
        (F.col("x.key") == F.col("y.key")) & (F.col("x.meets") == F.col("y.meets")) & (F.col("x.class") != F.col("y.class"))
        & (F.struct("x.size", "x.node") < F.struct("y.size", "y.node"))
        & (F.least("x.most", "y.most") * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent))
    return x.join(y, possible).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.class").alias("a_class"), F.col("y.class").alias("b_class"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", together: int = 1
) -> DataFrame:
    """One row per input row: `doc_id, n_shingles, component_id, kept`.

    `together` changes the cost, never the result: 2 lists far fewer pairs where
    very many texts share a template, but takes more shuffles.

    Two texts are linked when 100 * shared >= percent * united distinct shingles
    of `shingle_words` words (A-Z in lower case). `component_id` is the smallest
    id reachable over links, null ids counting as larger than any other; `kept`
    marks exactly one row of each component, one with that id. Texts without
    words are linked with nothing, so each is kept. Repeated rows are copies. An
    empty table gives an empty result. Other columns are ignored.

    Every node is paired with the nodes drawn for each of its keys. First each
    node's most frequent partner is tested, then those of its other partners
    that are still in another component, and last all pairs of nodes with
    partners that are still in different components and could be alike enough.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), lower_ascii(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = checkpointed_step(spark, texts.mapInArrow(
        _find_sets(shingle_words), f"doc_id {id_type}, row long, n_shingles long, node long, keys array<long>, near array<long>"))

    same_key = Window.partitionBy("key")
    place = F.struct(F.xxhash64("node", "key"), "node")
    drawn = F.array(F.min(place).over(same_key)["node"], F.max(place).over(same_key)["node"])
    met = rows.select("node", F.explode("keys").alias("key")).select("node", drawn.alias("drawn"))
    met = met.select("node", F.explode("drawn").alias("other"))
    here = rows.select("node", F.explode("near").alias("other"))
    # Two drawn nodes meet in both orders; one comparison serves both.
    pair = F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high")
    partners = met.unionByName(here).where("node <> other").groupBy(*pair).agg(F.count("*").alias("count"), F.min("other").alias("a"))
    partners = partners.withColumn("b", F.when(F.col("a") == F.col("low"), F.col("high")).otherwise(F.col("low")))
    partners = partners.withColumn("turn", F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a")))
    partners = checkpointed_step(spark, partners.select("a", "b", "turn"))

    asked = partners.select(F.col("a").alias("node")).unionByName(partners.select(F.col("b").alias("node"))).distinct()
    members = checkpointed_step(spark, texts.select("text").mapInArrow(_packed_sets(shingle_words), "node long, members binary").join(
        asked, "node", "left_semi").dropDuplicates(["node"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links between the classes of those pairs of nodes that are alike enough."""
        right = pairs.join(members.select(F.col("node").alias("b"), F.col("members").alias("right")), "b")
        both = right.join(members.select(F.col("node").alias("a"), F.col("members").alias("left")), "a")
        return checkpointed_step(spark, both.select("a", "b", "left", "right", "a_class", "b_class").mapInArrow(_confirm(percent), "a long, b long"))

    found = []

    def classed(frame: DataFrame, column: str) -> DataFrame:
        """The frame with the nodes of a column replaced by their classes so far."""
        for step in found:
            frame = frame.join(step.select(F.col("node").alias(column), "root"), column, "left").withColumn(
                column, F.coalesce("root", column)).drop("root")
        return frame

    closest = partners.where("turn = 1").select("a", "b", F.col("a").alias("a_class"), F.col("b").alias("b_class"))
    found.append(connected_components(confirmed(closest)))
    # Only the classes found so far are joined further, a far smaller graph than that of all nodes.
    apart = partners.where("turn > 1").select("a", "b", F.col("a").alias("a_class"), F.col("b").alias("b_class"))
    apart = classed(classed(apart, "a_class"), "b_class")
    found.append(connected_components(confirmed(apart.where("a_class <> b_class"))))
    found.append(connected_components(confirmed(_pairs_apart(members, classed, percent, together))))

    # A text without words is a component of its own, named by its row.
    placed = classed(rows.drop("keys", "near").withColumn("class", F.col("node")), "class").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.col("class")).otherwise(F.col("row")))
    group = ["group", (F.col("n_shingles") > 0).alias("worded")]
    placed = checkpointed_step(spark, placed.select("doc_id", "row", "n_shingles", *group))
    first = checkpointed_step(spark, placed.groupBy("group", "worded").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")))
    return placed.join(first, ["group", "worded"]).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("first.row") == F.col("row")).alias("kept"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, all columns kept, that stay when each group of near copies
    keeps its row with the smallest id, a null one counting as larger than any other.
    Rows equal in id and text stay once; texts without words are all kept."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    named = keyed.select(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key").alias("doc_id"), "text")
    stay = near_duplicates(named, shingle_words, percent).where("kept").select(F.col("doc_id.key").alias("key")).distinct()
    return keyed.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
