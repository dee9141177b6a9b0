"""Count the word pieces of texts without building them.

A trie of the vocabulary gets failure links: where no edge fits, the link leads
to the node of what remains once the longest leading pieces are taken off, and
the node knows how many pieces that takes. One pass over a word's bytes then
gives the length of its greedy longest-match segmentation.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Words whose lengths a task remembers at once.
REMEMBERED_WORDS = 500_000


class PieceCounter(dict):
    """Number of pieces per word (bytes), computed on first use and remembered."""

    def __init__(self, pieces: Iterable[bytes], lead: bytes = b""):
        super().__init__()
        self.lead = lead
        self.edges: dict[int, int] = {}  # node * 256 + byte -> node
        ends = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.edges.setdefault(node << 8 | byte, len(self.edges) + 1)
                ends.setdefault(node, False)
            ends[node] = node != 0
        self.link: list[int] = [-1] * len(ends)  # -1: no segmentation goes on from here
        self.taken: list[int] = [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.edges.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                queue.append(node)
                if ends[node]:
                    self.link[node], self.taken[node] = 0, 1
                else:
                    self.link[node], self.taken[node] = self._step(self.link[parent], byte, self.taken[parent])

    def _step(self, node: int, byte: int, taken: int) -> tuple[int, int]:
        """Follow links from `node` until an edge for `byte` fits; the node it leads to and the pieces taken."""
        while node >= 0:
            after = self.edges.get(node << 8 | byte)
            if after is not None:
                return after, taken
            taken += self.taken[node]
            node = self.link[node]
        return -1, taken

    def __missing__(self, word: bytes) -> int:
        node = taken = 0
        for byte in self.lead + word:
            node, taken = self._step(node, byte, taken)
            if node < 0:
                break
        while node > 0:
            taken += self.taken[node]
            node = self.link[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = taken = taken if node == 0 else 1  # a word that can't be segmented is one unknown token
        return taken


def read_ranks(lines: Iterable[bytes]) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(
    docs: DataFrame, pieces: Iterable[bytes], lead: bytes = b" ", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: `doc_id, n_words, n_tokens`.

    Words are separated by white space (0x20, 0x09 to 0x0D); `lead` is put before
    each, as byte-level vocabularies store word starts with a space. A word with
    no segmentation counts as one token. Null and empty texts count 0; ids may be
    null or repeat. An empty table gives an empty result. Other columns are
    ignored. The vocabulary is sent to every executor once; its size doesn't
    depend on the documents.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(list(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = PieceCounter(vocabulary.value, lead)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                n_tokens.append(sum(map(lengths.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
