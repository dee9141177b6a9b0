"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Every partition of documents sends its sorted 64-bit fingerprints, as
Golomb-Rice coded gaps, to the owners of their value ranges. An owner answers
each message with a bitmap of the fingerprints that occur more than once. Only
documents with such a fingerprint are suspects; their bytes are compared
through the SHA-256 of the whole text, so no text leaves the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import checkpointed

#: Fingerprints one owner compares at a time, on average.
PRINTS_PER_OWNER = 1_000_000
#: Fingerprints a partition gathers before it sends them.
PRINTS_PER_MESSAGE = 1_000_000


def encode(values: np.ndarray) -> bytes:
    """Rising unsigned 64-bit values as Golomb-Rice coded gaps.

    A gap is written as its quotient by 2**k in unary and its k low bits; k
    suits the mean gap. The code starts with the count, k and the first value.
    """
    values = np.asarray(values, np.uint64)
    if not len(values):
        return b""
    gaps = np.diff(values)
    mean = int(values[-1] - values[0]) // max(1, len(gaps))
    k = max(0, mean.bit_length() - 1)
    high = (gaps >> np.uint64(k)).astype(np.int64)
    stops = np.cumsum(high + 1) - 1  # unary: `quotient` zeros, then a one
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, np.uint8)
    unary[stops] = 1
    low = ((gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    head = np.array([len(values), k, values[0]], np.uint64).tobytes()
    return head + np.packbits(np.concatenate([low.ravel(), unary])).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The values that `encode` was given."""
    if not code:
        return np.zeros(0, np.uint64)
    n, k, first = (int(x) for x in np.frombuffer(code, np.uint64, 3))
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=24))
    low = bits[: (n - 1) * k].reshape(n - 1, k).astype(np.uint64) << np.arange(k, dtype=np.uint64)
    stops = np.flatnonzero(bits[(n - 1) * k :])[: n - 1]
    high = np.diff(stops, prepend=-1) - 1
    gaps = (high.astype(np.uint64) << np.uint64(k)) + low.sum(axis=1, dtype=np.uint64)
    return np.cumsum(np.concatenate([np.array([first], np.uint64), gaps]), dtype=np.uint64)


def _messages(n_owners: int):
    """Per partition: coded fingerprints for each owner, first those seen once, then the repeated ones."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def message(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(parts).view(np.uint64), return_counts=True)
            owners = ((values >> np.uint64(32)) * np.uint64(n_owners) >> np.uint64(32)).astype(np.int64)
            rows = []
            for owner in np.unique(owners):
                own = owners == owner
                rows.append((int(owner), encode(values[own & (counts == 1)]), encode(values[own & (counts > 1)])))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                ["owner", "single", "repeated"])

        parts, held = [], 0
        for batch in batches:
            parts.append(batch.column(0).to_numpy(zero_copy_only=False))
            held += len(parts[-1])
            if held >= PRINTS_PER_MESSAGE:
                yield message(parts)
                parts, held = [], 0
        if held:
            yield message(parts)

    return send


def _answer(messages: pa.Table) -> pa.Table:
    """For each message to an owner, the bitmap of its single fingerprints that occur elsewhere."""
    singles = [decode(x) for x in messages["single"].to_pylist()]
    repeated = [decode(x) for x in messages["repeated"].to_pylist()]
    values, counts = np.unique(np.concatenate(singles + repeated + repeated), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(x, shared)).tobytes() for x in singles]
    return pa.table({"message": messages["message"], "bitmap": pa.array(bitmaps, pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprints that a message's bitmap marks, and the repeated ones it sent."""
    for batch in batches:
        for single, repeated, bitmap in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            values = decode(single)
            marks = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(values)).astype(bool)
            found = np.concatenate([values[marks], decode(repeated)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], ["print"])


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The distinct values of a one-column frame of longs that occur more than once."""
    spark = prints.sparkSession
    n_owners = prints.count() // PRINTS_PER_OWNER + 1
    sent = checkpointed(spark, prints.mapInArrow(
        _messages(n_owners), "owner long, single binary, repeated binary"
    ).withColumn("message", F.monotonically_increasing_id()))
    answers = sent.groupBy("owner").applyInArrow(_answer, "message long, bitmap binary")
    return sent.join(answers, "message").select("single", "repeated", "bitmap").mapInArrow(
        _suspects, "print long").distinct()


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", normalize: Column | None = None
) -> DataFrame:
    """One row per input row: `doc_id, keep_id, group_size, kept, text_sha256`.

    Texts are equal when their normalised forms are (`normalize`, by default the
    text unchanged; null counts as empty). Of equal texts the row with the
    largest id stays, a null id counting as the smallest; of repeated rows with
    that id exactly one stays. An empty table gives an empty result. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(normalize if normalize is not None else F.col(text_col), F.lit(""))
    rows = checkpointed(spark, docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("print"), F.sha2(text, 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")))
    suspects = checkpointed(spark, repeated_fingerprints(rows.select("print")))
    groups = (
        rows.join(suspects, "print", "left_semi").groupBy("text_sha256")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")
