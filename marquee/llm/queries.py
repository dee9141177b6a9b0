"""Corpus-preparation jobs over a folder of tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, exact_dedup, language_id, merkle, mixing, near_dedup, packing, repeats, secrets, sharding, token_counts, toxicity, whitening

N_SHARDS = 8
#: Documents with this toxicity or more are rejected.
TOXIC_AT = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: its id's checksum decides. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of near copies, on pairs of words."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with their positions."""
    return secrets.find_secrets(_table(spark, data_dir, "documents"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("place", "copies")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt into shards of near-equal bytes, equal texts together."""
    dealt = sharding.shard_documents(_table(spark, data_dir, "documents"), N_SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_lengths(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word-piece lengths of every document; the vocabulary is a rank file, by default in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        pieces = token_counts.read_ranks(lines)
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), pieces)


def toxic_tagger(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Tagger | None:
    """A tagger fitted on the labelled documents that aren't held out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out(3, 1))
    return toxicity.fit_from_labels(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, and where."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.tag_documents(docs, toxic_tagger(spark, docs, data_dir))
    return scored.select("doc_id", F.coalesce(_held_out(3, 1), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_AT).cast("int").alias("predicted"), "toxic_spans")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~_held_out(4, 2)))
    return language_id.identify(docs, model).select(
        "doc_id", F.coalesce(_held_out(4, 2), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences; the tokenizer is a JSON file, by default in TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as definition:
        run = packing.token_run(_table(spark, data_dir, "documents"), definition.read())
    return packing.pieces(run).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def merkle_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof of belonging to the dataset, tried on texts of which some have lost their line breaks."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = _table(spark, data_dir, "documents").select(*fields, text.alias("found"))
    docs = docs.select("doc_id", "source", merkle.leaf_hash(*[F.col(f) for f in fields]).alias("leaf"),
                       merkle.leaf_hash(*[F.col(f) for f in fields[:-1]], F.col("found")).alias("found_leaf"))
    proofs = merkle.manifest(docs)
    folded = merkle.fold(F.col("row.found_leaf"), F.col("steps"))
    return proofs.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("steps")), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight directions in which embeddings vary most."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
