"""Tag toxic spans with a linear-chain conditional random field.

Labels say which documents are toxic, not which words. The words are labelled
first: the fewest word forms that occur in toxic documents only and explain all
of them. On these labelled tokens a two-state chain is fitted, whose features
are a word and its beginnings. Forward-backward marginals give each token's
probability to be toxic; a document's score is the chance that any likely one is.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens handled in lockstep; a text's chunks are linked by their products.
CHUNK = 64
BEGINNINGS = (3, 4, 5, 6)
_EDGES = b".,;:!?\"'()[]*$%&#"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
REMEMBERED_WORDS = 200_000
#: Marginals need some 200 bytes a token, so texts are scored in blocks of about this many tokens.
TOKENS_AT_ONCE = 50_000
#: Lower chances aren't added up, or every long text would seem toxic.
LEAST_CHANCE = 0.05


def features(word: bytes) -> list[str]:
    """The word in lower case, without outer punctuation, and its beginnings."""
    text = word.decode(errors="replace").lower().strip(_EDGES.decode())
    return ["=" + text, *(text[:k] for k in BEGINNINGS if len(text) > k)]


def marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per token: the probability of state 1, and of each move (00, 01, 10, 11) into it.

    `scores` are the tokens' log potentials for state 1 (0 for state 0), texts
    lie between consecutive `bounds`, `moves` holds the log potentials of moves.
    Before its first token a text is in state 0.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((4, 0))
    lengths = np.diff(bounds)
    chunks = -(-lengths // CHUNK)
    first = np.concatenate([[0], np.cumsum(chunks)])
    at = np.arange(len(scores)) + np.repeat(first[:-1] * CHUNK - bounds[:-1], lengths)
    n = int(first[-1])
    step = np.zeros((4, n * CHUNK))
    step[0] = step[3] = 1.0  # padding changes nothing
    t = np.exp(moves)
    odds = np.exp(np.clip(scores, -30, 30))
    step[0, at], step[1, at], step[2, at], step[3, at] = t[0], t[1] * odds, t[2], t[3] * odds
    a, b, c, d = np.ascontiguousarray(step.reshape(4, n, CHUNK).transpose(0, 2, 1))

    p, q, r, s = np.ones(n), np.zeros(n), np.zeros(n), np.ones(n)
    for j in range(CHUNK):
        p, q, r, s = p * a[j] + q * c[j], p * b[j] + q * d[j], r * a[j] + s * c[j], r * b[j] + s * d[j]
        top = np.maximum(np.maximum(p, q), np.maximum(r, s))
        p, q, r, s = p / top, q / top, r / top, s / top
    products = list(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist(), strict=True))
    enter, leave = np.empty((2, n)), np.empty((2, n))
    starts, stops = set(first[:-1].tolist()), set((first[1:] - 1).tolist())
    x, y = 1.0, 0.0
    for i, (p, q, r, s) in enumerate(products):
        if i in starts:
            x, y = 1.0, 0.0
        enter[:, i] = x, y
        x, y = x * p + y * r, x * q + y * s
        x, y = x / (x + y), y / (x + y)
    x, y = 1.0, 1.0
    for i in range(n - 1, -1, -1):
        if i in stops:
            x, y = 1.0, 1.0
        leave[:, i] = x, y
        p, q, r, s = products[i]
        x, y = p * x + q * y, r * x + s * y
        x, y = x / (x + y), y / (x + y)

    before = np.empty((2, CHUNK, n))
    after = np.empty((2, CHUNK, n))
    x, y = enter
    for j in range(CHUNK):
        before[0, j], before[1, j] = x, y
        x, y = x * a[j] + y * c[j], x * b[j] + y * d[j]
        total = x + y
        x, y = x / total, y / total
    x, y = leave
    for j in range(CHUNK - 1, -1, -1):
        after[0, j], after[1, j] = x, y
        x, y = a[j] * x + b[j] * y, c[j] * x + d[j] * y
        total = x + y
        x, y = x / total, y / total
    joint = np.stack([before[0] * a * after[0], before[0] * b * after[1], before[1] * c * after[0], before[1] * d * after[1]])
    joint = (joint / joint.sum(0)).transpose(0, 2, 1).reshape(4, -1)[:, at]
    return joint[1] + joint[3], joint


def document_scores(chance: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the chance that any of its likely tokens is toxic, or the highest chance if none is likely."""
    likely = np.where(chance >= LEAST_CHANCE, np.minimum(chance, 1 - 1e-12), 0.0)
    none = np.concatenate([[0.0], np.cumsum(np.log1p(-likely))])
    highest = np.maximum.reduceat(np.append(chance, 0.0), bounds[:-1])
    return np.where(np.diff(bounds) > 0, np.maximum(highest, -np.expm1(np.diff(none[bounds]))), 0.0)


@dataclass
class Tagger:
    """Weights of features, the bias of state 1 and the log potentials of moves."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray


class _WordScores(dict):
    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger = tagger

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        known = self.tagger.weights
        self[word] = score = self.tagger.bias + sum(known.get(f, 0.0) for f in features(word))
        return score


def label_forms(
    toxic: list[np.ndarray], clean: list[np.ndarray], contexts: np.ndarray, names: list[str], covers: int = 3, rare: float = 0.002
) -> set[int]:
    """Word forms that mark toxic texts, by position in `names`: found in hardly
    any clean text, and chosen one by one by how many toxic texts they explain
    that fewer than `covers` chosen forms explain yet. `contexts` counts the
    different words before each form in toxic texts: a chance word that many
    copies of one toxic text share has few."""
    none = [np.zeros(0, np.int64)]
    in_clean = np.bincount(np.concatenate(clean + none), minlength=len(names))
    least = max(2, len(toxic) // 50)
    usable = (in_clean <= rare * len(clean)) & (contexts >= least)
    holders = defaultdict(set)
    for i, forms in enumerate(toxic):
        for f in forms[usable[forms]].tolist():
            holders[f].add(i)
    open_texts, explained, chosen = set(range(len(toxic))), Counter(), set()
    while True:
        gains = {f: len(ids & open_texts) for f, ids in holders.items()}
        holders = {f: ids for f, ids in holders.items() if gains[f] >= least}
        if not holders:
            return chosen
        most = max(gains.values())
        # Of forms that explain about as much, the most specific one.
        best = max((f for f in holders if gains[f] >= 0.97 * most), key=lambda f: (names[f][0] == "=", len(names[f]), names[f]))
        chosen.add(best)
        for i in holders[best]:
            explained[i] += 1
            if explained[i] >= covers:
                open_texts.discard(i)
        word = names[best].lstrip("=")
        holders = {f: ids for f, ids in holders.items() if not _one_begins_other(word, names[f].lstrip("="))}


def _one_begins_other(a: str, b: str) -> bool:
    return a.startswith(b) or b.startswith(a)


def fit_tagger(texts: list[str], toxic: list[bool], steps: int = 30, rate: float = 0.5, tokens_at_once: int = TOKENS_AT_ONCE) -> Tagger | None:
    """Fit the chain by gradient steps on the likelihood of the labelled tokens; None without both labels."""
    index: dict[bytes, int] = {}
    tokens = [np.array([index.setdefault(w, len(index)) for w in t.encode().split()], np.int64) for t in texts]
    number: dict[str, int] = {}
    own = [[number.setdefault(f, len(number)) for f in features(word)] for word in index]
    names = list(number)
    own = np.array([x + x[:1] * (1 + len(BEGINNINGS) - len(x)) for x in own], np.int64).reshape(-1, 1 + len(BEGINNINGS))
    forms = [np.unique(own[np.unique(ids)]) for ids in tokens]
    # Pairs of a word and the one before it in toxic texts, then of a form and the word before it.
    pairs = [np.stack([ids[1:], ids[:-1]]) for ids, y in zip(tokens, toxic, strict=True) if y]
    word, before = np.unique(np.concatenate([*pairs, np.zeros((2, 0), np.int64)], axis=1), axis=1)
    contexts = np.unique(own[word] * len(index) + before[:, None]) // max(1, len(index))
    marked = label_forms(
        [f for f, y in zip(forms, toxic, strict=True) if y], [f for f, y in zip(forms, toxic, strict=True) if not y],
        np.bincount(contexts, minlength=len(names)), names)
    if not marked or all(toxic):
        return None
    usual = np.bincount(np.concatenate(forms), minlength=len(names)) >= 3
    first = np.ones(own.shape, bool)
    first[:, 1:] = own[:, 1:] != own[:, :1]  # without the filling
    of_word, of_name = np.nonzero(first)[0], own[first]
    is_marked = np.zeros(len(names), bool)
    is_marked[list(marked)] = True
    hit = np.bincount(of_word, is_marked[of_name], len(index)) > 0
    of_word, of_name = of_word[usual[of_name]], of_name[usual[of_name]]
    del own, forms

    blocks, held = [[]], 0
    for ids, y in zip(tokens, toxic, strict=True):
        if held > tokens_at_once:
            blocks.append([])
            held = 0
        blocks[-1].append((ids, hit[ids] & y))
        held += len(ids)
    blocks = [(np.concatenate([i for i, _ in b]), np.concatenate([y for _, y in b]), np.cumsum([0, *(len(i) for i, _ in b)])) for b in blocks]

    # Parameters: one weight per feature, the bias, the four moves.
    values = np.zeros(len(names) + 5)
    values[-5] = -3.0
    square = np.full(len(values), 1e-6)
    for _ in range(steps):
        per_word = np.bincount(of_word, values[of_name], len(index)) + values[-5]
        rest, moves = np.zeros(len(index)), np.zeros(4)
        for ids, truth, bounds in blocks:
            chance, joint = marginals(per_word[ids], bounds, values[-4:])
            rest += np.bincount(ids, truth - chance, len(index))
            last = np.concatenate([[False], truth[:-1]])
            last[bounds[:-1][np.diff(bounds) > 0]] = False
            moves += np.bincount(2 * last + truth, minlength=4) - joint.sum(1)
        slope = np.concatenate([np.bincount(of_name, rest[of_word], len(names)), [rest.sum()], moves]) - 0.01 * values
        square += slope**2
        values += rate * slope / np.sqrt(square)
    weights = {f: float(v) for f, v in zip(names, values, strict=False) if abs(v) > 0.02}
    return Tagger(weights, float(values[-5]), values[-4:].copy())


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, max_texts: int = 1500, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Tagger | None:
    """Fit on at most `max_texts` labelled texts of each label, chosen by a hash of their ids.

    One task fits the chain, as the bound holds its input small at any corpus size;
    only the weights reach the driver.
    """
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col(label_col) == label).select(F.col(id_col).alias("labelled_id"), F.lit(label).alias("label"))
        part = part.where("labelled_id IS NOT NULL").distinct().orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_texts)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.join(F.broadcast(chosen), docs[id_col] == chosen["labelled_id"]).where(docs[text_col].isNotNull())
    rows = rows.select("labelled_id", "label", docs[text_col].alias("text")).dropDuplicates(["labelled_id", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sorted(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        tagger = fit_tagger([text for _, _, text in held], [label == 1 for _, label, _ in held])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tagger)], pa.binary())], ["tagger"])

    fitted = rows.repartition(1).mapInArrow(fit, "tagger binary").collect()
    return pickle.loads(fitted[0].tagger) if fitted else None


def tag_documents(docs: DataFrame, tagger: Tagger | None, text_col: str = "text", span_at: float = 0.5) -> DataFrame:
    """The input rows with `toxicity` (0 to 1) and `toxic_spans`, an array of
    (start, end) in code points of the tokens with a probability of `span_at` or more.

    Null and empty texts score 0, as does every text without a tagger. Input
    columns of those two names are replaced; all others are kept as they are.
    """
    kept = docs.drop("toxicity", "toxic_spans")
    at = kept.columns.index(text_col)
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(model.value) if model.value else None
        for batch in batches:
            texts = batch.column(at)
            toxicity, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
            begin = 0
            while known is not None and begin < len(texts):
                scores, bounds, here = [], [0], begin
                while here < len(texts) and len(scores) < TOKENS_AT_ONCE:
                    scores.extend(map(known.__getitem__, (texts[here].as_py() or "").encode().split()))
                    bounds.append(len(scores))
                    here += 1
                chance, _ = marginals(np.array(scores), np.array(bounds), model.value.moves)
                toxicity[begin:here] = document_scores(chance, np.array(bounds))
                hits = np.flatnonzero(chance >= span_at)
                for i in np.unique(np.searchsorted(bounds, hits, side="right") - 1):
                    tokens = [m.span() for m in _WORD.finditer(texts[begin + int(i)].as_py())]
                    own = hits[(hits >= bounds[i]) & (hits < bounds[i + 1])] - bounds[i]
                    spans[begin + int(i)] = [dict(zip(("start", "end"), tokens[k], strict=True)) for k in own]
                begin = here
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(toxicity), pa.array(spans, spans_type)], [*batch.schema.names, "toxicity", "toxic_spans"])

    schema = kept.limit(0).withColumn("toxicity", F.lit(0.0)).withColumn(
        "toxic_spans", F.lit(None).cast("array<struct<start:bigint,end:bigint>>")).schema
    return kept.mapInArrow(tag, schema)
