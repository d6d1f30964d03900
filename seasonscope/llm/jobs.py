"""Corpus jobs over the tables documents and labels of one source folder.

Each job takes (spark, source_dir), applies one operator of this package to the
whole table and returns its result with digests of texts and token ids, so that
two runs can be compared without the texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.llm import (bpe, collocations, exact_duplicates, language_model, near_duplicates, packing, personal_data,
                             quality_model, quality_rules, repeated_passages, sharding, source_divergence, token_counts)

SHARDS = 8


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def _listed(spans: str) -> F.Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind of pattern matches, and all spans."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    counts = [F.expr(f"size(filter(spans, s -> s.by_pattern and s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("filter(spans, s -> s.by_pattern)"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and which document stays."""
    return near_duplicates.near_duplicate_groups(documents(spark, source_dir))


def judge_quality_by_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures, rule votes and verdict for every document."""
    return quality_rules.judged(documents(spark, source_dir))


def count_tokens_after_masking(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document before and after its personal data is masked."""
    vocabulary = bpe.vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    return token_counts.edited_token_counts(documents(spark, source_dir), vocabulary, personal_data.masks)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats an earlier passage, with a digest of what is left."""
    return (repeated_passages.without_repeated_passages(documents(spark, source_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def encode_and_decode(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = bpe.vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    decoded = bpe.decode(bpe.encode(documents(spark, source_dir), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def quality_scorer(spark: SparkSession, source_dir: str, docs: DataFrame) -> quality_model.AttentionModel:
    """The quality model, learned from the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    return quality_model.train(docs, labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label")))


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    docs = documents(spark, source_dir)
    return (quality_model.score(docs.select("doc_id", "text"), quality_scorer(spark, source_dir, docs))
            .select("doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= quality_model.KEEP_FROM).cast("int").alias("predicted")))


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, one row per document."""
    return exact_duplicates.exact_duplicates(documents(spark, source_dir))


def pack_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in sequences of 4096."""
    return packing.pack(documents(spark, source_dir), bpe.vocabulary_path("word_bpe_49k.json", tokenizer_dir))


def shuffle_into_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one document at most."""
    rows = documents(spark, source_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return (sharding.shuffle_into_shards(rows, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the wording of each source lies from other sources and from its language."""
    return source_divergence.source_divergence(documents(spark, source_dir))


def mine_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of two or three words that hold together best in each language."""
    return collocations.collocations(documents(spark, source_dir))


def score_by_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of every document under a model learned from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = documents(spark, source_dir)
    model = language_model.train(docs.where(~held_out))
    return (language_model.score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))
