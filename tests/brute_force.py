"""Pure-Python reference implementations of the YAML-reading queries that SQL cannot express, one table at a time."""

import ast
import re
from collections import Counter, defaultdict
from functools import cache

import yaml

from ledgerloom.plain_sql import build_statement
from tests.support import fetch_sql_records


class StringDateLoader(yaml.SafeLoader):
    """Load dates as strings. YAML 1.2 has no date type, so an invalid date is not an error."""


StringDateLoader.add_constructor(
    "tag:yaml.org,2002:timestamp", StringDateLoader.construct_scalar
)


def get_named_entries(parent, key: str) -> list[dict]:
    entries = parent.get(key) if isinstance(parent, dict) else None
    return [
        entry
        for entry in (entries if isinstance(entries, list) else [])
        if isinstance(entry, dict)
        and isinstance(entry.get("name"), str)
        and entry["name"]
    ]


def get_nested_string(value, *keys: str) -> str | None:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def get_column_metadata(model: dict) -> list[tuple]:
    """Return the name, description and policy tag of each column in a model."""
    return [
        (
            column["name"],
            get_nested_string(column, "description") or "",
            get_nested_string(column, "meta", "policy_tags"),
        )
        for column in get_named_entries(model, "columns")
    ]


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


class BruteForceReference:
    """Each public method produces the expected rows for the query of the same name."""

    def __init__(self, data_dir: str):
        self._sql = lambda name: fetch_sql_records(build_statement(name), data_dir)
        self.texts = {
            row["file_path"]: row["file_text"]
            for row in fetch_sql_records("FROM project_files", data_dir)
        }
        self.paths = sorted(
            filter(self._is_catalog_file, self.texts),
            key=lambda path: (path.lower(), path),
        )
        self.documents = {}
        for path in self.paths:
            try:
                self.documents[path] = yaml.load(self.texts[path], StringDateLoader)
            except (yaml.YAMLError, ValueError, AttributeError):
                continue
        self.models = [
            (path, model_pos, model)
            for path in self.paths
            for model_pos, model in enumerate(
                get_named_entries(self.documents.get(path), "models"), 1
            )
        ]
        self.inventory = {
            row["table_key"]: row for row in self._sql("inventory_resolve")
        }
        columns_by_table = defaultdict(list)
        for column in sorted(
            self._sql("column_definitions"), key=lambda column: column["position"]
        ):
            columns_by_table[column["table_id"]].append(column)
        self.defined = {
            key: columns_by_table[row["table_id"]]
            for key, row in self.inventory.items()
            if row["status"] == "ok"
        }
        self.first_models = {
            model["name"].lower(): (path, model_pos, model)
            for path, model_pos, model in self.models[::-1]
        }

    @staticmethod
    def _is_catalog_file(path: str) -> bool:
        directory, _, name = path.rpartition("/")
        return (
            name.lower() in ("schema.yml", "schema.yaml")
            and "target" not in directory
            and ".dbt" not in directory
        )

    def _synced(self, model: dict) -> list[tuple]:
        definitions = self.defined.get(model["name"].lower(), [])
        existing = get_column_metadata(model)
        keys = [name.lower() for name, _, _ in existing]
        synced = []
        for index, (entry, (name, description, policy)) in enumerate(
            zip(get_named_entries(model, "columns"), existing)
        ):
            for column in definitions:
                if (
                    column["column_name"].lower() == keys[index]
                    and keys[index] not in keys[index + 1 :]
                ):
                    description = description or column["description"]
                    if not (isinstance(entry.get("meta"), dict) and entry["meta"]):
                        policy = policy or column["policy_tag"]
            synced.append((name, description, policy))
        missing = [
            column
            for column in definitions
            if column["column_name"].lower() not in keys
        ]
        return synced + [
            (column["column_name"], column["description"], column["policy_tag"])
            for column in missing
        ]

    def catalog_files_scan(self):
        for order, path in enumerate(self.paths, 1):
            document = self.documents.get(path)
            has_models = (
                isinstance(document, dict)
                and isinstance(document.get("models"), list)
                and document["models"]
            )
            status = (
                "ok"
                if has_models
                else "no_models" if path in self.documents else "unreadable"
            )
            yield path, order, status, [
                model["name"] for model in get_named_entries(document, "models")
            ]

    def catalog_columns(self):
        for path, model_pos, model in self.models:
            for position, (entry, metadata) in enumerate(
                zip(get_named_entries(model, "columns"), get_column_metadata(model)), 1
            ):
                has_meta = (
                    isinstance(entry.get("meta"), dict) and len(entry["meta"]) > 0
                )
                yield path, model_pos, model["name"], position, *metadata[
                    :2
                ], has_meta, metadata[2]

    def source_declarations(self):
        def get_freshness_seconds(source: dict, key: str) -> int | None:
            threshold = (source.get("freshness") or {}).get(key) or {}
            period_seconds = {"minute": 60, "hour": 3600, "day": 86400}.get(
                threshold.get("period")
            )
            return (
                threshold["count"] * period_seconds
                if period_seconds and type(threshold.get("count")) is int
                else None
            )

        for path, document in self.documents.items():
            for source in get_named_entries(document, "sources"):
                database = get_nested_string(source, "database")
                database = database and re.sub(
                    r"{{ *env_var\( *.profile. *\) *}}", "prod", database
                )
                for table in get_named_entries(source, "tables"):
                    yield (
                        path,
                        source["name"],
                        table["name"],
                        database,
                        get_nested_string(source, "schema"),
                        get_nested_string(source, "loaded_at_field"),
                        get_freshness_seconds(source, "warn_after"),
                        get_freshness_seconds(source, "error_after"),
                    )

    def model_source_usage(self):
        locations = defaultdict(set)
        for _, source, table, *location in (
            row[:5] for row in self.source_declarations()
        ):
            locations[source.lower(), table.lower()].add(tuple(location))
        for row in self._sql("model_texts"):
            for source, table in set(
                map(
                    ast.literal_eval,
                    re.findall(r"{{\s*source(\(.*?\))\s*}}", row["sql_text"]),
                )
            ):
                matches = list(locations[source.lower(), table.lower()])
                status = {0: "undeclared", 1: "ok"}.get(len(matches), "conflicting")
                yield row["model"], source, table, status, *(
                    matches[0] if len(matches) == 1 else (None, None)
                )

    def declared_tests(self):
        for path, _, model in self.models:
            for column_name, entry in [
                (None, model),
                *(
                    (column["name"], column)
                    for column in get_named_entries(model, "columns")
                ),
            ]:
                for test in entry.get("tests") or []:
                    name = (
                        next(iter(test))
                        if isinstance(test, dict) and len(test) == 1
                        else test
                    )
                    if isinstance(name, str):
                        yield path, model["name"], column_name, name, get_nested_string(
                            test, name, "where"
                        )

    def catalog_sync(self):
        for path, model_pos, model in self.models:
            for position, metadata in enumerate(self._synced(model), 1):
                yield path, model_pos, model["name"], position, *metadata

    def catalog_change_log(self):
        before = {row[:5]: (row[5], row[7]) for row in self.catalog_columns()}
        for row in self.catalog_sync():
            if row[:5] not in before:
                yield *row[:5], "added", []
            elif row[5:] != before[row[:5]]:
                comparisons = zip(("description", "meta"), before[row[:5]], row[5:])
                yield *row[:5], "updated", [
                    field for field, old, new in comparisons if old != new
                ]

    def catalog_skip_report(self):
        counts = Counter((*row[:2], row[5]) for row in self.catalog_change_log())
        for path, model_pos, model in self.models:
            status = self.inventory.get(
                model["name"].lower(), {"status": "not_in_inventory"}
            )["status"]
            outcome = "synced" if status == "ok" else status
            yield path, model_pos, model["name"], outcome, counts[
                path, model_pos, "added"
            ], counts[path, model_pos, "updated"]

    def catalog_append_columns(self):
        for key, (path, model_pos, model) in self.first_models.items():
            names = [column["name"] for column in get_named_entries(model, "columns")]
            missing = [
                column
                for column in self.defined.get(key, [])
                if column["column_name"] not in names
            ]
            for position, column in enumerate(missing, len(names) + 1):
                yield path, model_pos, model["name"], position, column[
                    "column_name"
                ], column["tag_values"]

    def catalog_upsert_from_inventory(self):
        for key in self.defined:
            path, _, model = self.first_models.get(
                key, ("models/schema.yml", None, {"name": key})
            )
            unique_columns = {}
            for metadata in self._synced(model):
                unique_columns.setdefault(metadata[0].lower(), metadata)
            for position, metadata in enumerate(unique_columns.values(), 1):
                yield path, key, key not in self.first_models, position, *metadata

    def catalog_drift(self):
        for path, model_pos, model in self.models:
            if (definitions := self.defined.get(model["name"].lower())) is None:
                continue
            catalog_tags = {
                name.lower(): policy
                for name, _, policy in get_column_metadata(model)[::-1]
            }
            ddl_tags = {
                column["column_name"].lower(): column["policy_tag"]
                for column in definitions[::-1]
            }
            for key in {key for key, _ in catalog_tags.items() ^ ddl_tags.items()}:
                finding = (
                    "undocumented"
                    if key not in catalog_tags
                    else "stale" if key not in ddl_tags else "policy_differs"
                )
                yield path, model_pos, model["name"], key, finding, catalog_tags.get(
                    key
                ), ddl_tags.get(key)

    def misspelt_catalog_columns(self):
        for path, model_pos, model in self.models:
            catalog_names = [name for name, _, _ in get_column_metadata(model)]
            ddl_names = [
                column["column_name"]
                for column in self.defined.get(model["name"].lower(), [])
            ]
            matched_names = {name.lower() for name in catalog_names} & {
                name.lower() for name in ddl_names
            }
            for position, name in enumerate(catalog_names, 1):
                candidates = [
                    ddl_name
                    for ddl_name in ddl_names
                    if not matched_names & {name.lower(), ddl_name.lower()}
                ]
                distances = [
                    edit_distance(name.lower(), candidate.lower())
                    for candidate in candidates
                ]
                if (min_distance := min(distances, default=3)) <= 2:
                    yield path, model_pos, position, name, candidates[
                        distances.index(min_distance)
                    ], min_distance

    def _layouts(self):
        files = {row["model"]: row for row in self._sql("model_texts")}
        requests = {row["row_id"]: row for row in self._sql("layout_requests")}
        best_matches = defaultdict(list)
        for row in self._sql("layout_candidates"):
            best_matches[row["model"]] += [requests[row["row_id"]]] * row["is_best"]
        for name in {
            model["name"].strip(" ").lower() for _, _, model in self.models
        } - {""}:
            path = files.get(name, {}).get("sql_path")
            if len(best_matches[name]) != 1:
                yield name, path, (
                    "ambiguous"
                    if best_matches[name]
                    else "no-match" if path else "no-sql"
                ), *[None] * 6
                continue
            layout = [
                best_matches[name][0][key]
                for key in (
                    "row_id",
                    "partition_column",
                    "partition_type",
                    "cluster_columns",
                )
            ]
            status, *change = self._rewritten(files[name]["sql_text"], *layout[1:])
            yield name, path, status, *layout, *change

    @staticmethod
    def _rewritten(
        sql_text: str,
        partition_column: str | None,
        partition_type: str | None,
        cluster_columns: list[str],
    ) -> tuple:
        if not (
            config_match := re.search(r"(?is){{\s*config\s*\((.*?)\)\s*}}", sql_text)
        ):
            return "no-config", None, None
        if "materialized='view'" in "".join(
            config_match[1].lower().replace('"', "'").split()
        ):
            return "is-view", None, None
        existing_keys = set(re.findall(r"(\w+)\s*=", config_match[1]))
        added_settings = []
        if partition_column and "partition_by" not in existing_keys:
            added_settings.append(
                f"partition_by = {dict(field=partition_column, data_type=partition_type)}"
            )
        if cluster_columns and not existing_keys & {"cluster_by", "clustered_by"}:
            added_settings.append(f"clustered_by = {cluster_columns}")
        if not added_settings:
            return "no-op", None, None
        lines = [
            f"    {line.removesuffix(',')},"
            for line in (config_match[1].strip(), *added_settings)
            if line
        ]
        return (
            "updated",
            added_settings,
            sql_text.replace(
                config_match[0], "\n".join(["{{ config(", *lines])[:-1] + "\n) }}", 1
            ),
        )

    def layout_assign(self):
        return (row[:7] for row in self._layouts())

    def layout_rewrite_sql(self):
        return ((*row[:2], *row[7:]) for row in self._layouts() if row[2] == "updated")

    def project_migration_run(self):
        dependencies = {
            row["model"]: row["upstream_models"] for row in self._sql("model_sql_index")
        }
        layouts = {row[0]: row[2] for row in self.layout_assign()}
        sync_results = defaultdict(list)
        for _, _, model, *outcome in self.catalog_skip_report():
            sync_results[model.lower()].append(outcome)
        unresolved = {row[0] for row in self.model_source_usage() if row[3] != "ok"}
        waves = self._sql("model_migration_waves")
        problems = {}
        for row in waves:
            model = row["model"]
            problem_flags = {
                "undocumented": not sync_results[model],
                "not_synced": any(
                    outcome != "synced" for outcome, *_ in sync_results[model]
                ),
                "ambiguous_layout": layouts.get(model) == "ambiguous",
                "missing_input": row["missing_inputs"] > 0,
                "unresolved_source": model in unresolved,
                "loop": row["wave"] is None,
            }
            problems[model] = [name for name in problem_flags if problem_flags[name]]
        for row in waves:
            model, visited = row["model"], [row["model"]]
            for node in visited:
                visited += [
                    upstream
                    for upstream in dependencies[node]
                    if upstream in dependencies and upstream not in visited
                ]
            blocker = (
                None
                if problems[model]
                else min(filter(problems.get, visited), default=None)
            )
            status = (
                "blocked"
                if problems[model]
                else "waiting" if blocker is not None else "ready"
            )
            change_count = sum(
                added + updated for _, added, updated in sync_results[model]
            )
            yield model, row["wave"], change_count, layouts.get(model), problems[
                model
            ], status, blocker
