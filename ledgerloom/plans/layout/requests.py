"""Parse layout requests and match them to models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.model_text import (
    partition_type,
    extract_tokens,
    mark_identifier_boundaries,
)
from ledgerloom.operators.lookup import lookup
from ledgerloom.workspace import materialize


def parse_requests(sheet_rows: DataFrame) -> DataFrame:
    """Parse each row of the layout sheet into a request whose ``score`` is the number of columns it lists."""

    def split_names_sql(column: str) -> str:
        return f"array_remove(transform(split(coalesce({column}, ''), ','), name -> trim(name)), '')"

    return (
        sheet_rows.filter("sheet = 'layout'")
        .selectExpr(
            "row_id",
            f"{split_names_sql('partition_by_column')} AS partition_columns",
            f"{split_names_sql('clustered_by_column')} AS cluster_columns",
        )
        .selectExpr("*", "get(partition_columns, 0) AS partition_column")
        .select(
            "*",
            partition_type("partition_column").alias("partition_type"),
            F.expr("size(partition_columns) + size(cluster_columns) AS score"),
        )
    )


def match_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each model with every request whose columns all occur in its SQL, flagging the top-scoring matches."""
    normalized_requests = _with_column_sets(requests)
    column_sets = normalized_requests.groupBy("names").agg(
        F.max("score").alias("top_score")
    )
    matches = materialize(_match_models(column_sets, index))
    best_scores = matches.groupBy("model").agg(F.max("top_score").alias("best_score"))
    pairs = lookup(
        lookup(matches, best_scores, ["model"]), normalized_requests, ["names"], "inner"
    )
    return pairs.selectExpr("model", "row_id", "score", "score = best_score AS is_best")


def select_best_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """For each matched model, return the number of top-scoring requests (``rivals``) and their lowest ``row_id``."""
    column_sets = _keep_top_score(
        _with_column_sets(requests).withColumn("rivals", F.lit(1)), "names"
    )
    return _keep_top_score(_match_models(column_sets, index), "model")


def _with_column_sets(requests: DataFrame) -> DataFrame:
    """Normalize each request's columns to a set of lowercase ``names``, so identical sets are matched only once."""
    names_sql = "sort_array(array_distinct(transform(partition_columns || cluster_columns, name -> lower(name))))"
    return requests.filter("score > 0").selectExpr(
        "row_id", "score", f"{names_sql} AS names"
    )


def _keep_top_score(scored_requests: DataFrame, group_key: str) -> DataFrame:
    return (
        scored_requests.groupBy(group_key, "score")
        .agg(F.sum("rivals").alias("rivals"), F.min("row_id").alias("row_id"))
        .groupBy(group_key)
        .agg(F.expr("max(struct(score, rivals, row_id)) AS best"))
        .select(group_key, "best.*")
    )


def _match_models(column_sets: DataFrame, index: DataFrame) -> DataFrame:
    """Join each column set to every ``model`` whose SQL contains all of its ``names`` as whole identifiers.

    A matching model must contain every token in the set, so the rarest token is used as the join key
    to find candidates. A common column therefore adds no candidates when requested with a rare one.
    """
    texts = index.selectExpr("model", "lower(sql_text) AS text")
    model_tokens = texts.select(
        "model", F.explode(extract_tokens("text")).alias("token")
    )
    request_tokens = column_sets.select(
        "*", F.explode(extract_tokens("array_join(names, ' ')")).alias("token")
    )
    sets_by_rarest_token = (
        lookup(request_tokens, model_tokens.groupBy("token").count(), ["token"])
        .groupBy(*column_sets.columns)
        .agg(F.expr("min(struct(count, token)).token AS token"))
        .selectExpr(
            "*",
            f"transform(names, name -> {mark_identifier_boundaries('name')}) AS marked_names",
        )
    )
    marked_texts = texts.selectExpr(
        "model", f"{mark_identifier_boundaries('text')} AS marked_text"
    )
    return (
        lookup(
            lookup(model_tokens, sets_by_rarest_token, ["token"], "inner"),
            marked_texts,
            ["model"],
            "inner",
        )
        .filter("forall(marked_names, name -> contains(marked_text, name))")
        .select("model", *column_sets.columns)
    )
