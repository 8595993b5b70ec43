"""Parse and edit a model's templated SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import sql_text

_IDENTIFIER_CHARS = r"\p{L}\p{N}_"
_MODEL_REF_PATTERN = r"""\{\{\s*ref\s*\(\s*(['"])(\w+)\1\s*\)\s*\}\}"""
_SOURCE_REF_PATTERN = (
    r"""\{\{\s*source\s*\(\s*(['"])([^'"]+)\1\s*,\s*(['"])([^'"]+)\3\s*\)\s*\}\}"""
)
_CONFIG_BLOCK_PATTERN = r"(?is)\{\{\s*config\s*\((.*?)\)\s*\}\}"
_VIEW_CONFIG_PATTERN = r"""(?i)materialized\s*=\s*['"]view['"]"""


def upstream_models(model_sql: str) -> Column:
    """Extract the distinct model names from ``{{ ref('name') }}`` calls, lowercased and sorted."""
    names = f"regexp_extract_all({model_sql}, {sql_text(_MODEL_REF_PATTERN)}, 2)"
    return F.expr(
        f"sort_array(array_distinct(transform({names}, name -> lower(name))))"
    )


def extract_source_refs(model_sql: str) -> Column:
    """Extract the distinct ``source_name`` and ``table_name`` pairs from ``{{ source('a', 'b') }}`` calls."""
    sources, tables = (
        f"regexp_extract_all({model_sql}, {sql_text(_SOURCE_REF_PATTERN)}, {group})"
        for group in (2, 4)
    )
    return F.expr(
        f"array_distinct(zip_with({sources}, {tables}, (s, t) -> struct(s AS source_name, t AS table_name)))"
    )


def extract_tokens(lowercase_text: str) -> Column:
    """Extract the distinct tokens, each either an identifier or any other single non-space character."""
    token_pattern = sql_text(f"[{_IDENTIFIER_CHARS}]+|[^ ]")
    return F.expr(
        f"array_distinct(regexp_extract_all({lowercase_text}, {token_pattern}, 0))"
    )


def mark_identifier_boundaries(lowercase_text: str) -> str:
    """Build SQL that adds a ``B`` marker at both ends of lowercase text and around each non-identifier character.

    A name occurs as a whole identifier if and only if the marked name is a substring of the marked
    text. This replaces one regex per name with a plain substring search.
    """
    return f"concat('B', regexp_replace({lowercase_text}, {sql_text(f'[^{_IDENTIFIER_CHARS}]')}, {sql_text('B$0B')}), 'B')"


def partition_type(column_name: str) -> Column:
    """Return DATE if the name contains "date" but not "time", "ts" or "stamp", else TIMESTAMP; null for null input."""
    is_date = f"lower({column_name}) LIKE '%date%' AND lower({column_name}) NOT RLIKE 'time|ts|stamp'"
    return F.expr(
        f"CASE {is_date} WHEN true THEN 'DATE' WHEN false THEN 'TIMESTAMP' END"
    )


def extract_config(model_sql: str) -> Column:
    """Extract the arguments of the first ``{{ config(...) }}`` block; null if there is no such block."""
    return F.expr(
        f"get(regexp_extract_all({model_sql}, {sql_text(_CONFIG_BLOCK_PATTERN)}, 1), 0)"
    )


def is_view(config: str) -> str:
    return f"{config} RLIKE {sql_text(_VIEW_CONFIG_PATTERN)}"


def missing_layout_config(
    config: str, partition_column: str, partition_type: str, cluster_columns: str
) -> Column:
    """Return the requested partitioning and clustering settings missing from ``config``, as an array of strings."""

    def has_setting(*keys: str) -> str:
        return f"{config} RLIKE " + sql_text(
            rf"(?<![{_IDENTIFIER_CHARS}])(?:{'|'.join(keys)})\s*="
        )

    partition_template = sql_text("partition_by = {'field': '%s', 'data_type': '%s'}")
    cluster_template = sql_text("clustered_by = ['%s']")
    separator = sql_text("', '")
    return F.expr(
        f"""array_compact(array(
                IF({partition_column} IS NULL OR {has_setting("partition_by")},
                   NULL, format_string({partition_template}, {partition_column}, {partition_type})),
                IF(size({cluster_columns}) = 0 OR {has_setting("clustered_by", "cluster_by")},
                   NULL, format_string({cluster_template}, array_join({cluster_columns}, {separator})))))"""
    )


def append_config(model_sql: str, config: str, new_settings: str) -> Column:
    """Rewrite the first config block to contain ``config`` followed by ``new_settings``, one per line."""
    trimmed = f"btrim({config}, ' \\t\\n\\r\\u000B\\u000C')"
    existing_settings = f"regexp_replace(nullif({trimmed}, ''), ',\\\\z', '')"
    config_block = f"concat('{{{{ config(\\n    ', concat_ws(',\\n    ', {existing_settings}, {new_settings}), '\\n) }}}}')"
    return F.expr(
        f"array_join(split({model_sql}, {sql_text(_CONFIG_BLOCK_PATTERN)}, 2), {config_block})"
    )
