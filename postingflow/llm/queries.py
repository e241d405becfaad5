"""Each corpus operator with production parameters over a folder of tables.

Every function takes ``(spark, data_dir)``, reads whole tables named
``<data_dir>/<table>.parquet`` and returns one row per document, page or piece.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingflow.llm import (
    adaptive_rules, language_id, language_model, leaks, packing, rule_ensemble, sharding, simhash, token_planes, url_trust,
    whitening,
)
from postingflow.llm.tables import crc_remainder, fresh_path, stored, table

URL_RULES = [
    url_trust.Rule("allow", "com/"),
    url_trust.Rule("block", "example.com/en/"),
    url_trust.Rule("allow", "www.example.com/en/"),
    url_trust.Rule("block", "net/es/"),
    url_trust.Rule("block", "net/fr/"),
]
GOOD_SCORE = 0.3
SHARDS = 16
PACKED_END_ID = 2
FILE_END_ID = 0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled url, by rule or by its host's place in the link graph."""
    return url_trust.judged_urls(table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return leaks.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def fitted_quality(spark: SparkSession, data_dir: str, docs: DataFrame) -> rule_ensemble.RuleEnsemble:
    """The quality rules learned from the labels outside the held-out fifth."""
    labels = table(spark, data_dir, "labels").where(crc_remainder(F.col("doc_id"), 5) != 0)
    return rule_ensemble.fit_rules(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is worth keeping, and the decision."""
    docs = table(spark, data_dir, "documents")
    score = fitted_quality(spark, data_dir, docs).score(F.col("text"))
    held_out = F.coalesce(crc_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each text under the neural model and under word counts."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_remainder(F.col("doc_id"), 5) == 1, F.lit(False))
    scores = language_model.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    docs = table(spark, data_dir, "documents")
    return packing.pack(packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"), PACKED_END_ID))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all token ids as compressed planes and digests what is read back."""
    path = fresh_path(spark, "token-planes")
    token_planes.write_token_file(
        table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), FILE_END_ID, path)
    return token_planes.read_token_file(spark, path, with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(crc_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    found = language_id.predict_languages(docs, language_id.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether its language's and source's fences keep it."""
    return adaptive_rules.judged(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document; shards are near equal in bytes, equal texts stay together."""
    return sharding.balanced_shards(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable embedding on the eight leading components, scaled to variance one.

    Entries count in steps of 1/1024, so that sums over any number of rows are exact.
    ``deviation`` is null where it needs more than 64 bits.
    """
    usable = whitening.usable_vectors(table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
    steps = stored(usable.select("vec_id", F.transform(
        "vector", lambda c: F.floor(c.cast("double") * 1024).cast("bigint") + 100_000).alias("vector")), "embedding-steps")
    whitener = whitening.fit_whitener(steps, components=8)
    n, sums = F.lit(whitener.n).cast("bigint"), F.array(*[F.lit(int(s)).cast("bigint") for s in whitener.sums])
    squares = F.zip_with("vector", sums, lambda x, s: F.try_multiply(n * x - s, n * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("bigint"), F.try_add)
    projected = stored(whitener.project(steps.withColumn("deviation", deviation)).drop("vector"), "whitened")
    error = whitening.identity_error(projected)
    explained = F.array(*map(F.lit, whitener.explained)).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
