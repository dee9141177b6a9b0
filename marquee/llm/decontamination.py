"""Find benchmark items in training documents.

The items form a BM25 inverted index with block maxima. Every passage of every
document is a query. The sum of a block's highest weights bounds the score of
all its items, so a passage is scored only against blocks that could reach the
threshold. All items above it are retrieved, then confirmed by the share of
their word shingles, of question and of answer, that the passage holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.near_dedup import lower_ascii, shingle_sets
from marquee.llm.words import Words, mix, words_of
from marquee.sources.storage import checkpointed

#: Items of one index; more are searched in as many passes over the documents.
ITEMS_PER_INDEX = 5_000
ITEMS_PER_BLOCK = 64
SHINGLE = 5
_K1, _B = 1.2, 0.75


class BlockIndex:
    """Weights are shares of an item's own score: a passage with all its words scores 1."""

    def __init__(self, items: list[tuple], least_score: float, least_overlap: float, whole: tuple | None = None):
        """`items` are (id, question, answer) with lower-case texts; an answer may be empty.

        If they are part of a larger set, `whole` has its number of items, their mean
        length, and the words (sorted hashes) with the number of items that hold each.
        """
        self.least_score, self.least_overlap = least_score, least_overlap
        items = sorted((i for i in items if (i[1] + i[2]).split()), key=lambda i: (len((i[1] + " " + i[2]).split()), str(i[0])))
        self.ids = [i[0] for i in items]
        self.longest = max((len((q + " " + a).split()) for _, q, a in items), default=0)
        words = [(w.hashes()[a:b]) for w in words_of(pa.array([q + " " + a for _, q, a in items], pa.string()))
                 for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
        self.parts = [[h[a:b] for _, _, h, bounds in shingle_sets(pa.array(texts, pa.string()), SHINGLE)
                       for a, b in zip(bounds[:-1], bounds[1:], strict=True)] for texts in ([i[1] for i in items], [i[2] for i in items])]
        self.terms, term = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]), return_inverse=True)
        lengths = np.array([len(w) for w in words], np.int64)
        pair, count = np.unique(np.repeat(np.arange(len(items)), lengths) + term * max(1, len(items)), return_counts=True)
        self.item, of_term = pair % max(1, len(items)), pair // max(1, len(items))
        holders = np.bincount(of_term, minlength=len(self.terms))
        total, mean, held = len(items), lengths.mean() if len(lengths) else 1.0, holders
        if whole:
            total, mean, held = whole[0], whole[1], whole[3][np.searchsorted(whole[2], self.terms)]
        rarity = np.log1p((total - held + 0.5) / (held + 0.5))[of_term]
        size = lengths[self.item] / max(1.0, mean)
        weight = rarity * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * size))
        self.weight = weight / np.bincount(self.item, weight, len(items))[self.item]
        self.postings = np.concatenate([[0], np.cumsum(holders)])
        # A last row of zeros stands for all words that no item has.
        self.highest = np.zeros((-(-len(items) // ITEMS_PER_BLOCK), len(self.terms) + 1))
        np.maximum.at(self.highest, (self.item // ITEMS_PER_BLOCK, of_term), self.weight)

    def search(self, words: Words) -> dict[tuple[int, int], tuple[float, float, int]]:
        """(text, item) -> (score, overlap, first word of the passage), the best of each pair."""
        found: dict[tuple[int, int], tuple[float, float, int]] = {}
        hashes = words.hashes()
        if not len(hashes) or not self.ids:
            return found
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        term = np.where(self.terms[place] == hashes, place, len(self.terms))
        # Texts are cut into segments as long as the longest item. Two in a row form a
        # passage, so that each run of an item's length lies in one.
        lengths = np.diff(words.bounds)
        segments = -(-lengths // self.longest)
        before = np.cumsum(segments) - segments
        per_text = np.where(lengths > 0, np.maximum(1, segments - 1), 0)
        text = np.repeat(np.arange(len(per_text)), per_text)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        start = words.bounds[text] + nth * self.longest
        stop = np.minimum(start + 2 * self.longest, words.bounds[text + 1])
        # A segment's bound counts each of its words once.
        known = np.flatnonzero(term < len(self.terms))
        of_text = words.text_of_word()[known]
        segment = before[of_text] + (known - words.bounds[of_text]) // self.longest
        pair = np.unique(segment * len(self.terms) + term[known])
        segment, word = pair // len(self.terms), pair % len(self.terms)
        one, two = before[text] + nth, np.where(segments[text] > 1, before[text] + nth + 1, segments.sum())
        possible = np.zeros((len(self.highest), len(start)), bool)
        for block, highest in enumerate(self.highest):
            bound = np.bincount(segment, highest[word], segments.sum() + 1)
            possible[block] = bound[one] + bound[two] >= self.least_score - 1e-9
        for i in np.flatnonzero(possible.any(0)):
            own = np.unique(term[start[i] : stop[i]])
            own = own[own < len(self.terms)]
            # The bound again, now with each word once.
            blocks = possible[:, i] & (self.highest[:, own].sum(1) >= self.least_score - 1e-9)
            if not blocks.any():
                continue
            count = self.postings[own + 1] - self.postings[own]
            at = np.arange(count.sum()) + np.repeat(self.postings[own] - np.cumsum(count) + count, count)
            scores = np.bincount(self.item[at], self.weight[at], len(self.ids))
            for item in np.flatnonzero(scores >= self.least_score):
                overlap = self._overlap(item, hashes[start[i] : stop[i]])
                key = (words.first + int(text[i]), int(item))
                if overlap >= self.least_overlap and (overlap, scores[item]) > found.get(key, (0.0, 0.0))[1::-1]:
                    found[key] = (float(scores[item]), overlap, int(start[i] - words.bounds[text[i]]))
        return found

    def _overlap(self, item: int, passage: np.ndarray) -> float:
        """The share of the question's shingles in the passage, or the answer's if that is less."""
        run = np.zeros(max(0, len(passage) - SHINGLE + 1), np.uint64)
        for j in range(SHINGLE):
            run = mix(run + passage[j : j + len(run)])
        shares = []
        for part in (self.parts[0][item], self.parts[1][item]):
            if len(part) > 1 or len(part) and np.isin(part, run).all():
                shares.append(float(np.isin(part, run).mean()))
            elif len(part):  # shorter than a shingle
                shares.append(self._short(part[0], passage))
        return min(shares, default=0.0)

    @staticmethod
    def _short(shingle: np.uint64, passage: np.ndarray) -> float:
        for size in range(1, SHINGLE):
            run = np.zeros(max(0, len(passage) - size + 1), np.uint64)
            for j in range(size):
                run = mix(run + passage[j : j + len(run)])
            if (mix(run + np.uint64(size)) == shingle).any():
                return 1.0
        return 0.0


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items per word; the row without a word counts items and all their words."""
    for batch in batches:
        for words in words_of(batch.column(0)):
            pairs = np.unique(np.stack([words.hashes(), words.text_of_word().astype(np.uint64)]), axis=1)
            terms, holders = np.unique(pairs[0], return_counts=True)
            items = np.count_nonzero(np.diff(words.bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *terms.view(np.int64).tolist()], pa.int64()), pa.array([items, *holders.tolist()], pa.int64()),
                 pa.array([len(words.starts)] + [0] * len(terms), pa.int64())], ["term", "holders", "words"])


def _indexes(items: DataFrame, item_col: str, question_col: str, answer_col: str | None, score: float, overlap: float) -> Iterator[BlockIndex]:
    rows = items.select(F.col(item_col).alias("item_id"), lower_ascii(question_col).alias("question"),
                        (lower_ascii(answer_col) if answer_col else F.lit("")).alias("answer")).distinct()
    passes = rows.count() // ITEMS_PER_INDEX + 1
    if passes == 1:
        yield BlockIndex([tuple(r) for r in rows.collect()], score, overlap)
        return

    def counted(part: DataFrame) -> DataFrame:
        return part.select(F.concat_ws(" ", "question", "answer")).mapInArrow(_word_counts, "term long, holders long, words long")

    counts = checkpointed(items.sparkSession, counted(rows).groupBy("term").agg(F.sum("holders").alias("holders"), F.sum("words").alias("words")))
    total, words = counts.where("term IS NULL").select("holders", "words").first()
    for i in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(passes)) == i)
        own = counts.join(counted(part).select("term"), "term", "left_semi").toArrow()
        terms, holders = own["term"].to_numpy().view(np.uint64), own["holders"].to_numpy()
        order = np.argsort(terms)
        yield BlockIndex([tuple(r) for r in part.collect()], score, overlap, (total, words / max(1, total), terms[order], holders[order]))


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    question_col: str = "text", answer_col: str | None = None, least_score: float = 0.5, least_overlap: float = 0.8,
) -> DataFrame:
    """One row per input row and item found in it: `doc_id, item_id, score, overlap, first_word`.

    `score` is the passage's BM25 score as a share of the item's own, `overlap`
    the share of the item's 5-word shingles in it. Case of A-Z is ignored. Items
    without words are never found; null and empty documents hold none. Ids may
    be null or repeat. Empty tables give an empty result. Other columns are
    ignored. Items are searched ITEMS_PER_INDEX at a time, which bounds what is
    sent to executors.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(text_col).alias("text"))
    types = rows.schema["doc_id"].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    schema = f"doc_id {types[0]}, item_id {types[1]}, score double, overlap double, first_word long"
    names = ["doc_id", "item_id", "score", "overlap", "first_word"]
    result = None
    for index in _indexes(items, item_col, question_col, answer_col, least_score, least_overlap):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for words in words_of(batch.column(1)):
                    found = shared.value.search(words)
                    if found:
                        texts, ids = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(texts)), pa.array([shared.value.ids[i] for i in ids]),
                             *(pa.array(c) for c in zip(*found.values(), strict=True))], names)

        part = rows.mapInArrow(search, schema)
        result = part if result is None else result.unionByName(part)
    return result


def drop_leaked(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", question_col: str = "text",
                answer_col: str | None = None, least_score: float = 0.5, least_overlap: float = 0.8) -> DataFrame:
    """The input rows, all columns kept, whose text holds none of the items."""
    at = docs.columns.index(text_col)
    for index in _indexes(items, item_col, question_col, answer_col, least_score, least_overlap):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for words in words_of(batch.column(batch.num_columns - 1)):
                    for text, _ in shared.value.search(words):
                        keep[text] = False
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(keep))

        lowered = docs.select("*", lower_ascii(docs.columns[at]).alias("__lowered"))
        docs = lowered.mapInArrow(clean, docs.schema)
    return docs
