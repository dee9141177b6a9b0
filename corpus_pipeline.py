"""Turn raw documents into shards of a training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the rows it keeps, with the
columns of `docs`; the last one adds each row's shard. Ids may be null or repeat;
a row with a null or empty text passes the filters but is never taken by the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, mixing, near_dedup, queries, sharding, toxicity
from marquee.sources.storage import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject toxic documents."""
    tagger = queries.toxic_tagger(spark, docs, data_dir)
    names = [f"column{i}" for i in range(len(docs.columns))]  # so that the score replaces no column
    scored = toxicity.tag_documents(docs.toDF(*names), tagger, text_col=names[docs.columns.index("text")])
    return scored.where(F.col("toxicity") < queries.TOXIC_AT).select(names).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target shares, repeating or leaving out documents."""
    return mixing.repeat_by_mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal documents into shards of near-equal bytes, equal texts together."""
    return sharding.deal_documents(docs, queries.N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus: `documents` after all stages, in one folder per shard.

    Each stage's result is written and read again for the next.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        kept = stage(spark, docs, data_dir)
        kept.write.partitionBy([c for c in kept.columns if c not in docs.columns]).parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
