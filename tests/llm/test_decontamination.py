import numpy as np
import pytest

from marquee.llm import decontamination


def words(rng, n):
    return " ".join(rng.choice([f"w{i}" for i in range(500)] + ["the", "of"] * 100, n))


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(8)
    items = [(i, words(rng, rng.integers(6, 60)), words(rng, 3)) for i in range(150)]
    rows, planted = [], set()
    for i in range(300):
        text = words(rng, rng.integers(0, 400))
        if i % 3 == 0:
            k = int(rng.integers(150))
            cut = rng.integers(len(text) + 1)
            text = f"{text[:cut]} {items[k][1].upper()} {items[k][2]} {text[cut:]}"
            planted.add((i, k))
        rows.append((i, text))
    return items, rows, planted


def test_planted_items_are_found_and_nothing_else(spark, make_docs, table, monkeypatch):
    items, rows, planted = table
    frame = spark.createDataFrame([*items, (900, None, None), (901, "", " ")], "item_id long, text string, answer string")
    for at_once in (5000, 60):
        monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", at_once)
        got = decontamination.find_leaks(make_docs([*rows, (None, None), (1000, "")]), frame, answer_col="answer").collect()
        assert {(r.doc_id, r.item_id) for r in got} == planted
    kept = decontamination.drop_leaked(make_docs(rows), frame, answer_col="answer")
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in planted}
    assert kept.columns == make_docs(rows).columns


def test_scores_do_not_depend_on_the_number_of_indexes(spark, make_docs, table, monkeypatch):
    items, _, _ = table
    frame = spark.createDataFrame([*items, (900, "", None)], "item_id long, text string, answer string")
    parts = make_docs([(i, question[: len(question) * 4 // 5]) for i, question, _ in items])
    scores = []
    for at_once in (5000, 60):
        monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", at_once)
        got = decontamination.find_leaks(parts, frame, least_overlap=0.3).collect()
        scores.append({(r.doc_id, r.item_id): r.score for r in got})
    assert len(scores[0]) > 100 and scores[0] == pytest.approx(scores[1])


def test_question_without_answer_is_no_leak(spark, make_docs, table):
    items, _, _ = table
    frame = spark.createDataFrame(items, "item_id long, text string, answer string")
    docs = make_docs([(1, "x " * 80 + items[9][1] + " y" * 80)])
    assert decontamination.find_leaks(docs, frame, answer_col="answer").count() == 0
    assert decontamination.find_leaks(docs, frame).count() == 1


def test_pruning_loses_no_item_above_the_threshold(table):
    import pyarrow as pa

    from marquee.llm.words import words_of

    items, rows, _ = table
    lowered = [t.lower() for _, t in rows[:80]]
    pruned = decontamination.BlockIndex(items, 0.3, 0.0)
    full = decontamination.BlockIndex(items, 0.3, 0.0)
    full.highest[:, :-1] = 1.0  # a bound that rules nothing out
    for w in words_of(pa.array(lowered)):
        assert pruned.search(w) == full.search(w) != {}


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(make_docs([(1, "a b")]), none).count() == 0
    assert decontamination.find_leaks(make_docs([]), none).count() == 0
    assert decontamination.drop_leaked(make_docs([(1, "a b")]), none).count() == 1
