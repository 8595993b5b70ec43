"""Queries that run the corpus operators on a data directory with production settings and flat, compact output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    bpe,
    language,
    licenses,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
)
from ledgerloom.llm.corpus import in_fold, read_table, tokenizer_path
from ledgerloom.llm.identifiers import KINDS
from ledgerloom.llm.vocabulary import Vocabulary

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes its language's calibrated rules."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return quality_rules.evaluate_documents(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality classifier's training split (two thirds of the labels)."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(1, 3))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score each document. ``held_out`` labels are reserved for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score_documents(
        docs, quality_classifier.train(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        packing.estimate_num_shards(docs),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word-BPE token count, with SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    encoded = bpe.encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on the three quarters that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family mentions and positions, matched notices and highest notice coverage."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of those recognized by format."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_recognized(kind: str) -> Column:
        return (
            F.size(F.filter("recognized", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_recognized, KINDS),
        F.sha2(format_spans("recognized"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and its component's smallest id at Hamming distance <= 2."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
