"""The inputs of a catalog migration."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.ddl import DEFAULT_POLICIES
from ledgerloom.plans.catalog import documents
from ledgerloom.plans.catalog.definitions import (
    get_inventory_definitions,
    resolve_inventory,
)
from ledgerloom.sources.tables import Sources
from ledgerloom.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class Catalog:
    """Parsed catalog documents and their models, plus the resolved inventory and its table definitions."""

    documents: DataFrame
    models: DataFrame
    inventory: DataFrame
    definitions: DataFrame


@dataclass(frozen=True)
class Project:
    """A modelling project's files, manually maintained spreadsheets and legacy warehouse tables.

    ``policies`` maps tag values to access policy ids in priority order; a column gets the first match.
    """

    files: DataFrame
    sheet_rows: DataFrame
    warehouse_tables: DataFrame
    policies: Mapping[str, str] = field(default_factory=DEFAULT_POLICIES.copy)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Project":
        sources = Sources(spark, data_dir)
        return cls(
            sources["project_files"], sources["sheet_rows"], sources["warehouse_tables"]
        )

    def inventory(self) -> DataFrame:
        return resolve_inventory(self.sheet_rows, self.warehouse_tables)

    def documents(self) -> DataFrame:
        return documents.parse_catalog_documents(self.files)

    def load(self) -> Catalog:
        """Parse the documents and resolve the inventory, materializing both for reuse."""
        parsed_documents, inventory = run_concurrently(
            lambda: materialize(self.documents()), lambda: materialize(self.inventory())
        )
        definitions = get_inventory_definitions(inventory, self.warehouse_tables)
        return Catalog(
            parsed_documents, documents.models(parsed_documents), inventory, definitions
        )
