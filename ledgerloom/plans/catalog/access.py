"""Enforcement of the catalog's access policies through a masked copy of a table for each audience."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ledgerloom.plans.catalog.documents import explode_documented_columns, models
from ledgerloom.sources.tables import SourceError
from ledgerloom.workspace import run_concurrently, store


def get_required_policies(documents: DataFrame, model: str) -> dict[str, set[str]]:
    """Return a model's policies by lowercase column name. Policies from duplicate column entries are combined.

    Raises ``SourceError`` if the model has no documented columns, so a misspelled name cannot disable masking.
    """
    columns = explode_documented_columns(
        models(documents).filter(F.col("table_key") == model.lower())
    )
    policy_rows = (
        columns.select(F.lower("column_name"), "policy_tag").distinct().collect()
    )
    if not policy_rows:
        raise SourceError(f"the catalog documents no column of {model}")
    policies = defaultdict(set)
    for name, policy in policy_rows:
        if policy:
            policies[name].add(policy)
    return dict(policies)


def mask_columns(
    df: DataFrame, policies: Mapping[str, set[str]], granted: Collection[str]
) -> DataFrame:
    """Null out each column that requires a policy not in ``granted``, preserving all rows, columns and types."""

    def apply_mask(field: StructField) -> Column:
        if policies.get(field.name.lower(), set()).issubset(granted):
            return F.col(f"`{field.name}`")
        return F.lit(None).cast(field.dataType).alias(field.name)

    return df.select(*map(apply_mask, df.schema))


def write_audience_tables(
    df: DataFrame,
    policies: Mapping[str, set[str]],
    grants: Mapping[str, Collection[str]],
    out: str,
) -> dict[str, DataFrame]:
    """Write each audience's masked table to ``out/audience=<name>`` and return the tables read back from storage.

    Restricted values are never written to an audience's files, so access can be granted per directory. If an
    audience has full access, ``df`` is computed once for its table and the others are derived from that copy.
    Otherwise ``df`` is read once per audience and should be a stored table.
    """

    def write_masked(table: DataFrame, audience: str) -> DataFrame:
        return store(
            mask_columns(table, policies, grants[audience]),
            f"{out}/audience={quote(audience, safe='')}",
        )

    all_policies = set().union(*policies.values())
    unrestricted = [
        audience
        for audience, granted in grants.items()
        if all_policies.issubset(granted)
    ]
    outputs = {audience: write_masked(df, audience) for audience in unrestricted[:1]}
    source_df = next(iter(outputs.values()), df)
    pending = [audience for audience in grants if audience not in outputs]
    outputs.update(
        zip(
            pending,
            run_concurrently(
                *(partial(write_masked, source_df, audience) for audience in pending)
            ),
        )
    )
    return {audience: outputs[audience] for audience in grants}
