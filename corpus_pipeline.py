"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, source_dir), works on what the one before it kept
and returns documents again; the last returns the pieces of packed sequences.
``run`` writes every stage's result to the shared checkpoint folder and reads it
back, so a failure repeats one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.llm import bpe, exact_duplicates, jobs, near_duplicates, packing, personal_data, quality_model
from seasonscope.session import workspace

# Documents that share this percentage of their word sequences are taken for copies.
COPIES_FROM = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    return docs.where(quality_model.scores(jobs.quality_scorer(spark, source_dir, docs)) >= quality_model.KEEP_FROM)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest doc_id."""
    return exact_duplicates.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    groups = near_duplicates.near_duplicate_groups(docs, COPIES_FROM)
    kept = groups.where("kept").select("doc_id").alias("kept")
    return docs.alias("docs").join(kept, F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind; n_chars follows the text."""
    redacted = personal_data.redact(docs, personal_data.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where the token ids of every document lie in sequences of 4096."""
    return packing.pack(docs, bpe.vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = jobs.documents(spark, source_dir)
    folder = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
