import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing

ROWS = [  # made up: odd spacing, scripts, control characters and the name of a control token
    (1, "Hello there, it's a  test.\n\n  Indented\tline "), (2, None), (3, ""), (4, " "), (5, "x  y  z 　w \x1c q\x85 r"),
    (6, "naïve — “quoted” … 東京 は 12,5 % don't we'll A.'s ''s"), (7, "<|endoftext|> plain"), (7, "same id"), (None, "no id"),
    (8, "long " * 5000), (9, "tail..,;  !"), (10, "🙂 🙂🙂 é")]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def expected(definition, rows):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows]


def test_pieces_and_sequences_give_back_every_token(spark, make_docs, definition, tmp_path):
    run = packing.token_run(make_docs(ROWS, 5), definition)
    found, length = packing.pieces(run, 64).collect(), 64
    by_sequence, by_document = {}, {}
    for p in sorted(found, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequence = by_sequence.setdefault(p.sequence_id, [])
        assert len(sequence) == p.offset
        sequence += ids
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert [len(s) for _, s in sorted(by_sequence.items())][:-1] == [length] * (len(by_sequence) - 1)

    stream = [i for _, s in sorted(by_sequence.items()) for i in s]
    for row in run.collect():
        by_document.setdefault(row.doc_id, []).append(stream[row.at : row.at + row.doc_tokens])
    want = {}
    for doc_id, ids in expected(definition, ROWS):
        want.setdefault(doc_id, []).append(ids)
    assert {k: sorted(v) for k, v in by_document.items()} == {k: sorted(v) for k, v in want.items()}

    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(run, length).collect()}
    assert whole == by_sequence


def test_word_forms_forgotten_in_between_change_nothing(make_docs, definition, monkeypatch):
    encoder = packing.Encoder(definition)
    texts = [(r[1] or "").encode() for r in ROWS]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    for _ in range(2):
        ids, bounds = encoder.encode(data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids for _, ids in expected(definition, ROWS)]


def test_empty_table(make_docs, definition):
    run = packing.token_run(make_docs([]), definition)
    assert packing.pieces(run).count() == packing.sequences(run).count() == 0
