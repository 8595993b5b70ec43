"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables. Its output
is written as Parquet and read back as the next stage's ``docs``, so a failure loses at most one stage of work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
)
from ledgerloom.llm.corpus import read_table, tokenizer_path
from ledgerloom.llm.queries import PACKING_TOKENIZER, training_labels
from ledgerloom.workspace import new_output_path, store


def keep_predicted_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop documents scoring below 0.5."""
    return quality_classifier.filter_by_quality_score(
        docs, quality_classifier.train(docs, training_labels(spark, sf_dir))
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that fail a certified per-language threshold."""
    return quality_rules.filter_by_quality_rules(
        docs, read_table(spark, sf_dir, "labels")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the lowest document id in each group."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = personal_data.redact(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position, for ``packing.assemble_sequences``."""
    packed_df = packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_predicted_good),
    ("quality_rules", keep_within_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes to ``<output_dir>/<stage>``, by default in the shared folder."""
    base_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
