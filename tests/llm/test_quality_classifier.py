import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.corpus import in_fold, read_table
from ledgerloom.llm.quality_classifier import (
    Ftrl,
    TrainingConfig,
    filter_by_quality_score,
    score_documents,
    extract_sparse_features,
    train,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import rows_moved


def test_held_out_accuracy(spark, usual):
    scores = queries.quality_scores(spark, usual).collect()
    labels = dict(
        read_table(spark, usual, "labels").select("doc_id", "quality").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    for label in 0, 1:
        correct = [
            row.predicted == label
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert len(correct) > 10 and np.mean(correct) >= 0.95


def test_scores_ignore_held_out_labels_and_other_columns(
    spark, usual, corpus, tmp_path
):
    flipped_label = F.when(in_fold(1, 3), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, usual, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    corpus.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        queries.quality_scores(spark, usual)
    )


def test_learns_word_order_across_shards(spark):
    """Both classes use the same words, so only bigrams can tell them apart."""
    texts = [
        f"{generate_prose(seed, 10)} {'fair deal done' if seed % 2 else 'done deal fair'}"
        for seed in range(400)
    ]
    docs_df = documents(spark, texts, quality=[seed % 2 for seed in range(400)])
    weights = train(
        docs_df, docs_df.filter("doc_id < 300"), TrainingConfig(shard_examples=80)
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in score_documents(docs_df, weights).collect()
    )


def test_max_examples_limits_training_set(spark):
    docs_df = documents(
        spark,
        [f"word{chr(97 + i)}" for i in range(26)],
        quality=[i % 2 for i in range(26)],
    )
    capped_nonzero, full_nonzero = (
        np.count_nonzero(
            train(docs_df, docs_df, TrainingConfig(max_examples=limit, epochs=1))
        )
        for limit in (4, 26)
    )
    assert full_nonzero - capped_nonzero == 22


def test_training_examples_are_deduplicated_before_shuffle(spark):
    def make_labelled_docs(count: int):
        ids_df = spark.range(count, numPartitions=4).selectExpr(
            "least(id, 25) AS doc_id"
        )
        return ids_df.selectExpr(
            "doc_id",
            "concat('word', char(97 + doc_id)) AS text",
            "doc_id % 2 AS quality",
        )

    with rows_moved(spark) as metrics:
        weights = train(
            make_labelled_docs(30_000), make_labelled_docs(26), TrainingConfig(epochs=1)
        )
    assert np.array_equal(
        weights,
        train(make_labelled_docs(26), make_labelled_docs(26), TrainingConfig(epochs=1)),
    )
    assert metrics.shuffled < 300


def test_ftrl_updates_match_published_algorithm():
    config = TrainingConfig(alpha=0.3, beta=1, l1=0.2, l2=0.5)
    rng = np.random.default_rng(0)
    optimizer = Ftrl(config, np.zeros(6), np.zeros(6))
    z = [0.0] * 6
    n = [0.0] * 6

    def reference_weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for _ in range(200):
        features, values, label = rng.permutation(6)[:3], rng.random(3), rng.integers(2)
        optimizer.learn(features, values, label)
        predicted = 1 / (
            1
            + math.exp(-sum(reference_weight(i) * x for i, x in zip(features, values)))
        )
        for i, x in zip(features, values):
            gradient = (predicted - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * reference_weight(i)
            n[i] += gradient**2
    assert np.allclose(optimizer.weights(), [reference_weight(i) for i in range(6)])


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array([text or "" for text in (*EDGE_CASE_TEXTS, "echo", "echo echo")])
    features, values, offsets = extract_sparse_features(texts, 18)
    for i in range(len(texts)):
        unbatched = extract_sparse_features(texts[i : i + 1], 18)
        assert np.array_equal(unbatched[0], features[offsets[i] : offsets[i + 1]])
        assert np.array_equal(unbatched[1], values[offsets[i] : offsets[i + 1]])


def test_handles_edge_case_rows_and_labels(spark, odd):
    labels = [
        (0, 0),
        (1, 0),
        (10, 0),
        (10, 1),
        (11, 1),
        (12, 1),
        (12, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (999, 1),
    ]
    weights = train(odd, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = score_documents(odd, weights).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert (
        scores[0].score == scores[1].score < 0.5 < scores[12].score == scores[13].score
    )
    assert scores[10].predicted == 0
    assert to_multiset(filter_by_quality_score(odd, weights)) == to_multiset(
        row for row, score in zip(odd.collect(), scores) if score.predicted
    )


def test_handles_empty_labels_and_documents(odd, no_labels):
    weights = train(odd.limit(0), no_labels)
    assert set(to_multiset(score_documents(odd, weights).drop("doc_id"))) == {(0.5, 1)}
    assert score_documents(odd.limit(0), weights).collect() == []
