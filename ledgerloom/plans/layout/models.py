"""Index a project's SQL models and resolve their dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.model_text import extract_source_refs, upstream_models
from ledgerloom.operators.graph import compute_max_depths
from ledgerloom.operators.lookup import lookup
from ledgerloom.sources.files import FILE_NAME_EXPR, exclude_build_folders
from ledgerloom.workspace import materialize


def model_index(project_files: DataFrame) -> DataFrame:
    """Return one row per model, keyed by lowercase file name. Duplicates resolve to the path that sorts first.

    ``project_files`` can come from a table or from a directory via ``read_tree``.
    """
    return (
        exclude_build_folders(project_files)
        .selectExpr("*", f"lower({FILE_NAME_EXPR}) AS name")
        .filter("endswith(name, '.sql')")
        .groupBy(F.expr("left(name, length(name) - length('.sql')) AS model"))
        .agg(
            F.min("file_path").alias("sql_path"),
            F.count("*").alias("copies"),
            F.expr("min_by(coalesce(file_text, ''), file_path) AS sql_text"),
        )
        .withColumn("upstream_models", upstream_models("sql_text"))
    )


def resolve_source_usage(index: DataFrame, declared_tables: DataFrame) -> DataFrame:
    """Resolve each model's source references to their declared database and schema, matching case-insensitively.

    The status is ok, undeclared, or conflicting if declarations disagree. Only ok rows have a location.
    """
    join_key = F.expr("struct(lower(source_name), lower(table_name)) AS source_key")
    location = "struct(database_name, schema_name)"
    source_locations = declared_tables.groupBy(join_key).agg(
        F.expr(
            f"IF(min({location}) = max({location}), min({location}), NULL) AS place"
        ),
        F.count("*").alias("declarations"),
    )
    source_refs = index.select(
        "model", F.inline(extract_source_refs("sql_text"))
    ).select("*", join_key)
    return lookup(source_refs, source_locations, ["source_key"]).selectExpr(
        "model",
        "source_name",
        "table_name",
        "nvl2(declarations, nvl2(place, 'ok', 'conflicting'), 'undeclared') AS status",
        "place.*",
    )


def migration_waves(index: DataFrame) -> DataFrame:
    """Assign each model to the earliest migration wave that follows all of its known upstream models.

    The wave is null for models in or downstream of a dependency cycle. References to unknown models do not affect it.
    """
    references = index.selectExpr(
        "model AS node", "explode_outer(upstream_models) AS upstream"
    )
    nodes = materialize(
        lookup(
            references,
            index.selectExpr("model AS upstream", "model AS known"),
            ["upstream"],
        )
        .groupBy("node")
        .agg(
            F.collect_list("known").alias("inputs"),
            F.expr("int(count(upstream) - count(known)) AS missing"),
        )
    )
    return nodes.join(compute_max_depths(nodes), "node").selectExpr(
        "node AS model",
        "size(inputs) AS known_inputs",
        "missing AS missing_inputs",
        "depth AS wave",
    )
