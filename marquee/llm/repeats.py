"""Remove passages that earlier documents already hold, by seed and extend.

Seeds are winnowed anchors: of the short word runs in a window, the one with the
least hash. Equal windows choose equal anchors, so every repeat meets its first
holder under a shared anchor. From there a match is extended to both sides over
all windows that chose the anchor; matching windows that touch or overlap join
into maximal repeats.

Most anchors lie in one text only. So texts first exchange bare anchors, and only
windows around those that several texts hold are compared. A task settles what
its own texts share and sends on only what it saw first, so a passage shared by
very many documents sends few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import mix, words_of

#: Words per anchor.
ANCHOR = 5
#: Words compared inside a task before its first windows go on.
WORDS_AT_ONCE = 1_000_000
_LAST = np.iinfo(np.int64).max
_SENT = "seed long, place long, text_key long, start int, length int, windows binary"


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for j in range(size):
        out = mix(out + hashes[j : j + len(out)])
    return out


def _chosen(hashes: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end: where each window begins, its text, the place of its anchor, and all anchors by place."""
    anchors = _runs(hashes, ANCHOR)
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(text[: max(0, len(hashes) - size + 1)] == text[size - 1 :])
    if not len(at):
        return at, at, at, anchors
    least = np.lib.stride_tricks.sliding_window_view(anchors, size - ANCHOR + 1).argmin(1)
    return at, text[at], (np.arange(len(least)) + least)[at], anchors


def _in_text(anchors: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(anchors + mix(text.astype(np.uint64)))


def _anchors(size: int):
    """Each text's anchors, once per task for anchors that other tasks may hold and once per text for those shared here.

    `owner` decides where a row goes: to the anchor's owner or, as its answer is known, anywhere.
    """

    def settle(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        keys, hashes, lengths = (np.concatenate(x) for x in zip(*held, strict=True))
        _, text, chosen, anchors = _chosen(hashes, lengths, size)
        new = np.concatenate([[True], np.diff(chosen) != 0])[: len(chosen)]
        text, seeds = text[new], anchors[chosen[new]].view(np.int64)
        _, once = np.unique(_in_text(seeds.view(np.uint64), text), return_index=True)
        text, seeds = text[once], seeds[once]
        _, first, group, count = np.unique(seeds, return_index=True, return_inverse=True, return_counts=True)
        known = np.flatnonzero(count[group] > 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([seeds[first], keys[text[known]]])), pa.array(np.concatenate([seeds[first], seeds[known]])),
             pa.array(np.concatenate([keys[text[first]], keys[text[known]]])),
             pa.array(np.repeat([False, True], [len(first), len(known)]))], ["owner", "seed", "text_key", "known"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column(1)):
                held.append((keys[words.first : words.last], words.hashes(), np.diff(words.bounds)))
                count += len(words.starts)
                if count >= WORDS_AT_ONCE:
                    yield from settle(held)
                    held, count = [], 0
        if held:
            yield from settle(held)

    return find


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text that other texts hold too, from rows sorted by seed."""
    last = None  # the latest row, and whether its seed is shared so far
    for batch in batches:
        seed, key, known = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
        if last is not None:
            seed, key, known = np.append(last[0], seed), np.append(last[1], key), np.append(last[2], known)
        same = np.diff(seed) == 0
        shared = known | np.append(False, same) | np.append(same, False)
        last = (seed[-1], key[-1], shared[-1])
        found = np.flatnonzero(shared[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(key[found]), pa.array(seed[found])], ["text_key", "seed"])
    if last is not None and last[2]:
        yield pa.RecordBatch.from_arrays([pa.array([last[1]], pa.int64()), pa.array([last[0]], pa.int64())], ["text_key", "seed"])


def _sent(*columns: np.ndarray, windows: pa.Array) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), windows], ["seed", "place", "text_key", "start", "length", "windows"])


def _seeds(size: int):
    """Rows of two kinds: shared anchors with the hashes of their windows, and (without `windows`) repeats found here."""

    def settle(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        places, keys, hashes, lengths, seeds, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        at, text, chosen, anchors = _chosen(hashes, lengths, size)
        wanted = _in_text(seeds.view(np.uint64), np.repeat(np.arange(len(counts)), counts))
        compared = np.isin(_in_text(anchors[chosen], text), wanted)
        at, text, chosen = at[compared], text[compared], chosen[compared]
        if not len(at):
            return
        start, windows = at - (np.cumsum(lengths) - lengths)[text], _runs(hashes, size)[at]
        by_place = np.argsort(places[text], kind="stable")
        _, first, group = np.unique(windows[by_place], return_index=True, return_inverse=True)
        back = np.empty(len(at), np.int64)
        back[by_place] = group
        repeated = places[text][by_place][first][back] < places[text]

        new = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(start) != 1) | (repeated[1:] != repeated[:-1])])
        here = np.flatnonzero(new)
        run = np.diff(np.append(here, len(at)))
        here, run = here[repeated[here]], run[repeated[here]]
        yield _sent(keys[text[here]], places[text[here]], keys[text[here]], start[here], run, windows=pa.nulls(len(here), pa.binary()))

        new = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(chosen) != 0)])
        here = np.flatnonzero(new)
        run = np.diff(np.append(here, len(at)))
        unsettled = np.add.reduceat(~repeated, here) > 0
        here, run = here[unsettled], run[unsettled]
        inside = np.repeat(here - np.concatenate([[0], np.cumsum(run)[:-1]]), run) + np.arange(run.sum())
        packed = pa.py_buffer(windows[inside].tobytes())
        offsets = np.concatenate([[0], np.cumsum(run * 8)]).astype(np.int32)
        yield _sent(anchors[chosen[here]].view(np.int64), places[text[here]], keys[text[here]], start[here], run,
                    windows=pa.Array.from_buffers(pa.binary(), len(here), [None, pa.py_buffer(offsets.tobytes()), packed]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            places, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for words in words_of(batch.column(2)):
                seeds = batch.column(3).slice(words.first, words.last - words.first)
                held.append((places[words.first : words.last], keys[words.first : words.last], words.hashes(), np.diff(words.bounds),
                             seeds.flatten().to_numpy(zero_copy_only=False), seeds.value_lengths().to_numpy(zero_copy_only=False)))
                count += len(words.starts)
                if count >= WORDS_AT_ONCE:
                    yield from settle(held)
                    held, count = [], 0
        if held:
            yield from settle(held)

    return find


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows whose words an earlier document holds, from rows sorted by seed and place.

    Of a seed that goes on in the next batch, each different window is carried over once.
    """
    carried, carried_places, last_seed = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        seed, place, key, start, length = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
        settled = batch.column(5).is_null().to_numpy(zero_copy_only=False)
        counts = np.where(settled, 0, length)
        row = np.repeat(np.arange(len(seed)), counts)
        windows = np.frombuffer(b"".join(batch.column(5).drop_null().to_pylist()), np.uint64)
        n = len(carried)
        places = np.concatenate([carried_places, place[row]])
        different, first, group = np.unique(np.concatenate([carried, windows]), return_index=True, return_inverse=True)
        held_by = places[first]
        repeated = (held_by[group] < places)[n:]
        of_last = np.zeros(len(different), bool)
        of_last[group[n:][seed[row] == seed[-1]]] = True
        if last_seed == seed[-1]:
            of_last[group[:n]] = True
        carried, carried_places, last_seed = different[of_last], held_by[of_last], seed[-1]

        inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = np.flatnonzero(repeated)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)
        begins = np.flatnonzero(new)
        run = np.diff(np.append(begins, len(hit)))
        begins = hit[begins]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([key[settled], key[row[begins]]])),
             pa.array(np.concatenate([start[settled], start[row[begins]] + inside[begins]]), pa.int32()),
             pa.array(np.concatenate([length[settled], run]), pa.int32())], ["text_key", "start", "length"])


def _cut(size: int, min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            totals, spans, kept = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = (text.as_py() or "").encode().split()
                merged: list[list[int]] = []
                for begin, n in sorted((r["start"], r["length"]) for r in runs or ()):
                    if merged and begin <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], begin + n + size - 1)
                    else:
                        merged.append([begin, begin + n + size - 1])
                merged = [m for m in merged if m[1] - m[0] >= min_words]
                totals.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in merged])
                for a, b in reversed(merged):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(spans, span), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "repeats", "kept_text"])

    return cut


def remove_repeats(
    docs: DataFrame, window: int = 13, min_words: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: `doc_id, n_words, repeats, kept_text`.

    `repeats` are the maximal runs of words (start and end position) made of
    windows of `window` words that also start in a document with a smaller id,
    if at least `min_words` long (by default one window). `kept_text` has the
    other words, joined by one space. Ids are whole numbers; a null id counts as
    larger than any other, and rows with the same id remove nothing from each
    other. Null and empty texts have no words. An empty table gives an empty
    result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("doc_id", "text"))
    anchors = texts.select("text_key", "text").mapInArrow(_anchors(window), "owner long, seed long, text_key long, known boolean")
    shared = anchors.repartition("owner").sortWithinPartitions("seed").mapInArrow(_shared, "text_key long, seed long")
    compared = texts.join(shared.groupBy("text_key").agg(F.collect_list("seed").alias("seeds")), "text_key")
    seeds = compared.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"), "text_key", "text", "seeds").mapInArrow(_seeds(window), _SENT)
    runs = seeds.repartition("seed").sortWithinPartitions("seed", "place").mapInArrow(
        _extend, "text_key long, start int, length int")
    runs = runs.groupBy("text_key").agg(F.collect_set(F.struct("start", "length")).alias("runs"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(runs, "text_key", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut(window, min_words or window),
        f"doc_id {id_type}, n_words long, repeats array<struct<start:long,end:long>>, kept_text string")
