import numpy as np
import pyarrow as pa

from marquee.llm import language_id

SOUNDS = {"aa": ["tho", "rin", "the", "and"], "bb": ["ção", "nho", "que", "ão"], "cc": ["sch", "ung", "ein", "ür"]}


def sentence(lang, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SOUNDS[lang], 2)) for _ in range(rng.integers(4, 60)))


def test_trigram_counts_stay_inside_their_texts():
    texts = ["abab", "", "ab", None, "Abc abc", "é" * 40]
    alone = [next(c for _, _, c in language_id.trigram_counts(pa.array([t], pa.string())))[0] for t in texts]
    together = np.vstack([c for _, _, c in language_id.trigram_counts(pa.array(texts, pa.string()))])
    assert (np.array(alone) == together).all()
    assert together.sum(1).tolist() == [2, 0, 0, 0, 5, 78]


def test_held_out_texts_and_odd_rows(make_docs):
    rows = [(i, sentence(lang, i), "s", lang) for i in range(300) for lang in [list(SOUNDS)[i % 3]]]
    model = language_id.fit(make_docs([*rows[:200], (None, None, "s", "aa"), (900, "abc", "s", None)]), per_language=40)
    got = {r.doc_id: r for r in language_id.identify(make_docs(rows[200:]), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, _, lang in rows[200:]]) > 0.98
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, "zzzxxx"), (None, sentence("aa", 1)), (5, "thorin " * 50_000)]
    odd = {r.doc_id: r for r in language_id.identify(make_docs(odd), model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert odd[4].lang_pred in SOUNDS and odd[4].rejected
    assert odd[5].lang_pred == odd[None].lang_pred == "aa" and not odd[5].rejected


def test_empty_tables(make_docs):
    assert language_id.fit(make_docs([])) is None
    assert language_id.identify(make_docs([]), None).count() == 0
    assert [r.lang_pred for r in language_id.identify(make_docs([(1, "abc")]), None).collect()] == ["und"]
