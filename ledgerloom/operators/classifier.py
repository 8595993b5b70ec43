"""Bag-of-words text classification.

Naive Bayes over hashed tokens trains in one aggregation and scores without a shuffle. The model
has ``features`` weights per label, regardless of row count.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_text
from ledgerloom.workspace import materialize, run_concurrently, store

_WORD_PATTERN = r"\p{L}+"


def words(text_expr: str, field: str) -> str:
    """Return SQL that tokenizes text into lowercase runs of letters, each prefixed with its source ``field``."""
    tokens_expr = f"regexp_extract_all(lower(coalesce({text_expr}, '')), {sql_text(_WORD_PATTERN)}, 0)"
    return f"transform({tokens_expr}, word -> '{field}:' || word)"


def train_test_split_sql(group_id: str) -> str:
    """Return SQL for an 80/20 train/test split of labelled rows that keeps each group in one split."""
    return f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN {group_id} % 5 = 0 THEN 'test' ELSE 'train' END"


def train(
    examples: DataFrame,
    *,
    balanced: bool = False,
    features: int = 1 << 15,
    max_weights: int = 1 << 25,
) -> PipelineModel | None:
    """Fit a model that predicts ``label`` from ``tokens``, or return None if there are no examples.

    All labels are included. With ``balanced``, every class gets the same total weight. The model is
    shipped to every task, so ``ValueError`` is raised if it would have more than ``max_weights`` weights.
    """
    max_labels = max_weights // features
    label_counts = (
        examples.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_labels + 1)
        .collect()
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"over {max_labels} labels do not fit the model; lower features or raise max_weights"
        )
    if not label_counts:
        return None
    labels = [label for label, _ in label_counts]
    class_weights = [
        label_counts[0]["count"] / count if balanced else 1.0
        for _, count in label_counts
    ]
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )
    label_indexer = StringIndexerModel.from_labels(
        labels, "label", "label_index", handleInvalid="skip"
    )
    weighted_df = label_indexer.transform(hashing_tf.transform(examples)).withColumn(
        "weight",
        F.expr(
            f"double(array({', '.join(map(str, class_weights))})[int(label_index)])"
        ),
    )
    naive_bayes = NaiveBayes(
        labelCol="label_index",
        weightCol="weight",
        smoothing=0.1,
        probabilityCol="",
        rawPredictionCol="",
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return PipelineModel([hashing_tf, naive_bayes.fit(weighted_df), label_converter])


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the ``predicted`` label, which is null only if ``model`` is None."""
    if model is None:
        return df.selectExpr("* EXCEPT (tokens)", "string(NULL) AS predicted")
    return model.transform(df).drop("tokens", "features", "prediction")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute per-label recall on the test split, plus overall accuracy in the row with a null label."""
    return (
        predictions.filter("split = 'test'")
        .selectExpr("label", "int(predicted <=> label) AS is_correct")
        .rollup("label")
        .agg(
            F.count("*").alias("test_rows"), F.avg("is_correct").alias("share_correct")
        )
    )


def train_and_predict(examples: DataFrame, out: str, **settings: int) -> DataFrame:
    """Train on the train ``split``, passing ``settings`` to ``train``, and predict for all rows.

    Writes ``model``, ``predictions`` and ``evaluation`` under ``out``. Use ``PipelineModel.load`` to
    reload the model for ``predict``.
    """
    examples = materialize(examples)
    model = train(examples.filter("split = 'train'"), **settings)

    def score_and_store() -> DataFrame:
        predictions = store(predict(model, examples), f"{out}/predictions")
        store(evaluate(predictions), f"{out}/evaluation")
        return predictions

    if model is None:
        return score_and_store()
    return run_concurrently(score_and_store, lambda: model.save(f"{out}/model"))[0]
