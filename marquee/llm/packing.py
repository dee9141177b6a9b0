"""Pack documents into token sequences of one length: concatenate and cut.

Tokens of all documents form one long run, in the order of the scan. A first
pass writes them to the shared folder with each document's place in its task's
part and adds up every part; the totals before a part (a prefix sum over one
row per part) turn places into global ones. A second pass cuts the run every
`length` tokens. Only the last sequence can be short.

`pieces` says which tokens of a document lie where. `sequences` builds the rows
themselves: a task completes all sequences that lie inside its part, and only
boundary records, the fragments at both ends of a part, are shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import text_slices
from marquee.sources.storage import new_workspace

SEQUENCE_TOKENS = 2048
#: The token that ends every document.
END = 1
#: Word forms a worker remembers; it starts anew beyond them.
REMEMBERED = 1_000_000
#: Text bytes encoded at once.
BYTES_AT_ONCE = 8_000_000

_FORM_STARTS = np.zeros(256, bool)  # bytes after a space with which a word surely begins
_FORM_STARTS[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_PUNCTUATION = np.array([0x20 < b < 0x7F and not chr(b).isalnum() and b != 0x27 for b in range(256)])


def forms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """Texts cut where a byte-level tokenizer always cuts, and each text's first form.

    These places are a space before a visible character and a punctuation mark
    other than an apostrophe after an ASCII letter or digit.
    """
    cuts = np.zeros(len(data) + 1, bool)
    if len(data):
        cuts[:-2] |= (data[:-1] == 0x20) & _FORM_STARTS[data[1:]]
        cuts[1:-1] |= _ALNUM[data[:-1]] & _PUNCTUATION[data[1:]]
    cuts[offsets] = True
    bounds = np.flatnonzero(cuts)
    if bounds[-1] != len(data):
        bounds = np.append(bounds, len(data))
    found = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
    return found, np.searchsorted(bounds, offsets)


class Encoder:
    """Token ids of many texts, each different word form encoded once."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # a text can't smuggle in control tokens
        self._known: dict[str, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids with END after each text, and where each text's ids begin (and the last end)."""
        words, first = forms(data, offsets)
        coded = words.dictionary_encode()
        different = coded.dictionary.to_pylist()
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [w for w in different if w not in self._known]
        for word, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[word] = array("I", found.ids).tobytes()
        codes = [self._known[w] for w in different]
        flat = np.frombuffer(b"".join(codes), np.uint32)
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        begins = np.cumsum(sizes) - sizes

        which = coded.indices.to_numpy()
        ends = np.cumsum(sizes[which])
        inside = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[which] - ends + sizes[which], sizes[which])
        bounds = np.concatenate([[0], ends])[first]
        return np.insert(flat[inside], bounds[1:], END), bounds + np.arange(len(bounds))


_encoders: dict[int, Encoder] = {}


def _encode(definition: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if hash(definition) not in _encoders:
            _encoders[hash(definition)] = Encoder(definition)
        encoder, part, before = _encoders[hash(definition)], TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1), BYTES_AT_ONCE):
                ids, bounds = encoder.encode(data, offsets)
                coded = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), last - first, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.full(last - first, part), pa.int32()),
                     pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), coded.cast(pa.binary())],
                    ["doc_id", "part", "place", "doc_tokens", "ids"])
                before += int(bounds[-1])

    return encode


def token_run(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: `doc_id, part, doc_tokens, ids, at`.

    `tokenizer` is the JSON definition of a byte-level tokenizer; `ids` are
    little-endian unsigned 32-bit token ids with END last; `at` counts the tokens
    of all documents before this one. A null or empty text is only END. Names of
    special tokens inside a text are ordinary text. Rows with the same id, or a
    null one, are separate documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    path = new_workspace(spark, "tokens")
    texts.mapInArrow(
        _encode(tokenizer), f"doc_id {id_type}, part int, place long, doc_tokens long, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    totals = written.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = totals.select(
        "part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return written.join(F.broadcast(before), "part").select(  # one row per part
        "doc_id", "part", "doc_tokens", "ids", (F.col("before") + F.col("place")).alias("at"))


def pieces(run: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The run cut every `length` tokens: `doc_id, start, length, doc_tokens, sequence_id, offset, ids`.

    `start` counts the tokens of the document before the piece, `offset` those of
    its sequence. An empty run has no pieces.
    """
    first, last = (F.floor(x / length) for x in (F.col("at"), F.col("at") + F.col("doc_tokens") - 1))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"), (end - start).alias("length"), F.col("doc_tokens"), sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"))

    return run.select("doc_id", F.inline(F.transform(F.sequence(first, last), piece)))


def _join(length: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(ats: list[int], ids: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([a // length for a in ats], pa.int64()), pa.array([a % length for a in ats], pa.int64()), pa.array(ids, pa.binary())],
                ["sequence_id", "offset", "ids"])

        held, begin, end = b"", 0, 0  # tokens not given out yet, and where they lie
        for batch in batches:
            ats, out = [], []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if at != end and held:
                    ats, out, held = [*ats, begin], [*out, held], b""
                if not held:
                    begin = at
                held, end = held + ids, at + len(ids) // 4
                cuts = [begin, *range(begin - begin % length + length, end + 1, length)]
                for a, b in zip(cuts, cuts[1:]):
                    ats.append(a)
                    out.append(held[(a - begin) * 4 : (b - begin) * 4])
                held, begin = held[(cuts[-1] - begin) * 4 :], cuts[-1]
            if out:
                yield row(ats, out)
        if held:
            yield row([begin], [held])

    return join


def sequences(run: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: `sequence_id, ids`, each `length` tokens long but for the last one."""
    parts = run.select("at", "ids").mapInArrow(_join(length), "sequence_id long, offset long, ids binary")
    whole = F.octet_length("ids") == 4 * length
    fragments = parts.where(~whole).groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("found"))
    joined = fragments.select("sequence_id", F.aggregate("found", F.lit(b""), lambda all_ids, f: F.concat(all_ids, f["ids"])).alias("ids"))
    return parts.where(whole).select("sequence_id", "ids").unionByName(joined)
