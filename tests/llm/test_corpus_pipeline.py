"""The stages on a small corpus; its toxic words are made up for the test."""

import corpus_pipeline
import numpy as np


def test_every_decision_takes_effect(spark, make_docs, tmp_path):
    rng = np.random.default_rng(4)
    common = [f"w{i}" for i in range(900)]
    text = lambda n: " ".join(rng.choice(common, n))
    rows = [(i, text(60) + (" zorgle " + text(5) + " quixnak" if i % 4 == 0 else ""), f"s{i % 3}") for i in range(400)]
    rows += [(1000 + i, rows[1][1] + f" x{i}", "s0") for i in range(30)]
    item = text(25)
    rows += [(2000, text(30) + " " + item, "s1"), (2001, None, None), (2002, "", "s1")]
    docs = make_docs(rows).selectExpr("doc_id", "text", "lang", "source", "n_chars", "doc_id * 2 AS toxicity", "'kept' AS place")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, kept, str(tmp_path))
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        ids.append([r.doc_id for r in kept.collect()])
    clean = {i for i, *_ in rows if i >= 400 or i % 4}
    assert set(ids[0]) == clean
    assert sorted(ids[1]) == sorted(clean - set(range(1000, 1030)))
    assert sorted(ids[2]) == sorted(set(ids[1]) - {2000})
    assert set(ids[3]) <= set(ids[2]) and max(ids[3].count(i) for i in set(ids[3])) <= 3
    shards = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {i: t for i, t, *_ in rows}
    assert sorted(r.doc_id for r in shards) == sorted(ids[3])
    assert all((r.text, r.toxicity, r.place) == (texts[r.doc_id], 2 * r.doc_id, "kept") for r in shards)
    loads = [sum(len(r.text) + 1 for r in shards if r.shard == shard) for shard in range(8)]
    assert max(loads) - min(loads) < 0.05 * sum(loads)
