import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and each leaf's siblings as one text, built level by level."""
    paths, nodes, at = [""] * len(leaves), leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for i, place in enumerate(at):
            paths[i] += "".join(d for j, d in enumerate(runs[place // 3]) if j != place % 3)
            at[i] = place // 3
        nodes = [sha("".join(r)) for r in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, "b": 1}, {"a": 3, None: 4, "é": 1, "z": 1, "Z": 2}, {"big": 100, "b": 10, "c": 28, "": 9}])
def test_matches_a_tree_built_in_order(make_docs, sizes):
    rows = [(i * 7 % 1009, None if i % 5 == 0 else f"text é {i}", source) for source, n in sizes.items() for i in range(n)]
    want = {}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([leaf(*r[:2]) for r in sorted((r for r in rows if r[2] == s), key=lambda r: r[0])]) for s in order}
    root, above = tree([built[s][0] for s in order])
    for s, over in zip(order, above, strict=True):
        for r, path in zip(sorted((r for r in rows if r[2] == s), key=lambda r: r[0]), built[s][1], strict=True):
            want[s, r[0]] = (built[s][0], root, path + over, root)
    docs = make_docs(rows).withColumn("leaf", merkle.leaf_hash(F.col("doc_id"), F.col("text")))
    got = merkle.manifest(docs).select(
        "row.source", "row.doc_id", "subroot", "root", merkle.siblings(F.col("steps")), merkle.fold(F.col("row.leaf"), F.col("steps"))).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(rows)


def test_repeated_rows_and_null_ids_still_fold_to_the_root(make_docs):
    docs = make_docs([(None, "a"), (None, "a"), (1, "b"), (1, "b"), (1, "c"), (2, None), (2, "")])
    docs = docs.withColumn("leaf", merkle.leaf_hash(F.col("doc_id"), F.col("text")))
    found = merkle.manifest(docs)
    root = merkle.fold(F.col("row.leaf"), F.col("steps"))
    assert [r[0] for r in found.select(root == F.col("root")).collect()] == [True] * 7
    wrong = merkle.fold(merkle.leaf_hash(F.lit("other")), F.col("steps"))
    assert [r[0] for r in found.select(wrong == F.col("root")).collect()] == [False] * 7


def test_empty_table(make_docs):
    assert merkle.manifest(make_docs([]).withColumn("leaf", F.lit("x"))).collect() == []
