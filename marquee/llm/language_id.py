"""Identify languages by the nearest of several centroids per language.

A text is a vector of byte-trigram counts, hashed into a fixed number of
buckets, weighted by TF-IDF and normalised. Each language has several centroids,
found by clustering its training vectors. The nearest centroid by cosine names
the language; a text too far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import text_slices

BUCKETS = 4096
#: Texts whose dense vectors are held at once.
TEXTS_AT_ONCE = 256
UNKNOWN = "und"

# Letters keep their bytes, in lower case for A-Z; everything else of ASCII becomes a space.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 0x20
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def trigram_counts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first, last, counts) with a row of BUCKETS counts for each of some consecutive texts."""
    for first, last, data, offsets in text_slices(texts):
        folded = _FOLD[data]
        codes = np.zeros(len(data), np.uint32)
        if len(data) > 2:
            codes[:-2] = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(2654435761) >> np.uint32(20)
        valid = np.zeros(len(data) + 1, bool)
        valid[: max(0, len(data) - 2)] = True
        for back in (1, 2):  # trigrams that run into the next text
            valid[np.maximum(offsets[1:] - back, 0)] = False
        for start in range(0, last - first, TEXTS_AT_ONCE):
            stop = min(start + TEXTS_AT_ONCE, last - first)
            a, b = offsets[start], offsets[stop]
            row = np.repeat(np.arange(stop - start), np.diff(offsets[start : stop + 1]))
            keep = valid[a:b]
            flat = np.bincount(row[keep] * BUCKETS + codes[a:b][keep], minlength=(stop - start) * BUCKETS)
            yield first + start, first + stop, flat.reshape(-1, BUCKETS)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts.astype(np.float32)) * idf)


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids and the language of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and the cosine, per row of counts."""
        cosine = _vectors(counts, self.idf) @ self.centroids.T
        best = cosine.argmax(1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Unit centroids of at most k groups of unit vectors (k-means by cosine)."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):  # start from the vector farthest from all so far
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        centroids = _unit(np.stack([vectors[own == c].sum(0) for c in np.unique(own)]))
    return centroids


def fit(
    train: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    per_language: int = 400, centroids: int = 4,
) -> LanguageModel | None:
    """Fit on rows with a text and a language; None if there are none.

    Document frequencies cover every training row. The centroids are clustered
    from about `per_language` rows of each language, chosen by a hash of the row.
    """
    train = train.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("place"))
    sizes = {r.lang: r["count"] for r in train.groupBy("lang").count().collect()}
    if not sizes:
        return None

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, counts in trigram_counts(batch.column(0)):
                found += (counts > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(found)], ["bucket", "texts"])

    seen = np.zeros(BUCKETS)
    for r in train.select("text").mapInArrow(frequencies, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect():
        seen[r[0]] = r[1]
    idf = np.log((1 + sum(sizes.values())) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, counts in trigram_counts(batch.column(1)):
                packed = [v.astype(np.float16).tobytes() for v in _vectors(counts, idf)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(packed, pa.binary())], ["lang", "vector"])

    share = F.pmod("place", F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (share < per_language / n))
    sample = train.where(chosen).select("lang", "text").mapInArrow(vectors, "lang string, vector binary").collect()
    by_lang: dict[str, list[bytes]] = {}
    for r in sorted(sample):
        by_lang.setdefault(r.lang, []).append(r.vector)
    found = {lang: cluster(_unit(np.stack([np.frombuffer(v, np.float16) for v in rows]).astype(np.float32)), centroids)
             for lang, rows in by_lang.items()}
    if not found:
        return None
    return LanguageModel(idf, np.vstack(list(found.values())), [lang for lang, c in found.items() for _ in c])


def identify(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text", reject_below: float = 0.1
) -> DataFrame:
    """One row per input row: `doc_id, lang_pred, score, rejected`.

    `score` is the cosine to the nearest centroid and `rejected` says that it is
    under `reject_below`. A text without a letter (or null, or any text without a
    model) is `und` with score 0 and rejected. Ids may be null or repeat. An
    empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"),
                       F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            lettered = batch.column(2).to_pylist()
            for first, last, counts in trigram_counts(batch.column(1)) if model else ():
                best, cosine = model.nearest(counts)
                for i in range(first, last):
                    if lettered[i]:
                        names[i], scores[i] = model.languages[best[i - first]], cosine[i - first]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(scores < reject_below)],
                ["doc_id", "lang_pred", "score", "rejected"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(classify, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")
