"""Parquet tables that support overwrite and upsert on top of immutable files.

Each write is a regular Parquet write to a new version directory, followed by a small commit file in
that directory. Versions without a commit file are ignored, so an interrupted write leaves the previous
version readable. Each version number is first reserved with an empty marker file in ``_started``, so the
latest can be found without listing the table's history. Only one writer per table is supported at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.expressions import to_naive_utc, sql_timestamp
from ledgerloom.operators.columns import SchemaDiff, diff_schemas, conform, union_all
from ledgerloom.operators.lookup import build_range_predicate, build_bloom_filter
from ledgerloom.operators.versions import first_per_key
from ledgerloom.session import get_parquet_codec
from ledgerloom.sources.folders import Folder
from ledgerloom.workspace import materialize

GRAINS = ("day", "week", "month", "quarter", "year")

_COMMIT_FILE = "_written.json"
_STARTED_MARKER = "_started"

# Spark prunes Parquet row groups on dates but not on timestamp_ntz, so watermarked tables add a hidden date column.
_WATERMARK_DAY = "_mark_day"

# Spark estimates a column's size from its share of a compressed row, and would otherwise broadcast millions of keys.
_MAX_JOINED_KEYS = 1_000_000

# Dictionary encoding looks up every value on write. For wide rows, large dictionaries are slow and save little space.
_DICTIONARY_BYTES = 32 * 1024


@dataclass(frozen=True)
class Layout:
    """Physical layout: one partition per ``grain`` of a time column, with rows sorted by the clustering columns.

    The partition's start date is stored in the column ``partition_name``.
    """

    cluster_by: Sequence[str] = ()
    partition_by: str | None = None
    grain: str = "day"
    partition_name: str = "partition_date"

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"cannot partition by {self.grain!r}")

    @property
    def folders(self) -> list[str]:
        return [self.partition_name] if self.partition_by else []

    @property
    def order(self) -> list[Column]:
        """The sort order of stored rows: the partition's start date, if any, then the clustering columns."""
        cluster_cols = [F.col(name) for name in self.cluster_by]
        if not self.partition_by:
            return cluster_cols
        date_col = F.col(self.partition_by).cast("date")
        return [
            date_col if self.grain == "day" else F.trunc(date_col, self.grain),
            *cluster_cols,
        ]

    def arrange(self, rows: DataFrame, *, across_files: bool) -> DataFrame:
        """Sort rows within each file and, if ``across_files`` is set, range-partition them so files do not overlap.

        Ranges are balanced by row count, so a large partition is written by multiple tasks.
        """
        if self.partition_by:
            rows = rows.withColumn(self.partition_name, self.order[0])
        sort_cols = [*self.folders, *self.cluster_by]
        if not sort_cols:
            return rows
        return (
            rows.repartitionByRange(*sort_cols) if across_files else rows
        ).sortWithinPartitions(*sort_cols)


@dataclass(frozen=True)
class _Commit:
    name: str
    schema: StructType
    follows: str | None
    batch: int | None
    mark: str | None

    def reaches_beyond(self, timestamp: datetime) -> bool:
        return self.mark is not None and datetime.fromisoformat(self.mark) > timestamp


def _format_version(number: int) -> str:
    return f"{number:010d}"


class StoredTable:
    """A table that is fully overwritten on each write.

    A write may include a ``batch`` ID. It is skipped unless the ID exceeds the last one committed,
    which makes replaying a streaming batch idempotent. ``marked_by`` names the watermark column, a
    timestamp whose maximum is recorded in each commit file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        marked_by: str | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.marked_by = marked_by
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return bool(self._live_writes())

    def read(self) -> DataFrame:
        return self._combine(self._required_writes())

    def high_water_mark(self) -> datetime | None:
        """Return the maximum of ``marked_by`` using only commit metadata, or None if the table is empty."""
        return max(
            (
                datetime.fromisoformat(commit.mark)
                for commit in self._live_writes()
                if commit.mark
            ),
            default=None,
        )

    def replace(
        self, rows: DataFrame, batch: int | None = None, *, in_ranges: bool = False
    ) -> None:
        """Overwrite the table. ``in_ranges`` skips the shuffle for rows already range-partitioned in layout order."""
        self._write(rows, self._live_writes(), keep=0, batch=batch, in_ranges=in_ranges)

    def superseded_folders(self) -> list[str]:
        """Return version directories that new reads no longer use. They can be deleted once running queries finish."""
        active_versions = [commit.name for commit in self._live_writes()]
        older_versions = (
            name
            for name in self._folder.names()
            if active_versions and name.isdigit() and name < active_versions[-1]
        )
        return [
            f"{self._folder.path}/{name}"
            for name in older_versions
            if name not in active_versions
        ]

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        if len(commits) > 1:
            raise ValueError(
                f"{self._folder.path} holds upserts; open it as a KeyedTable"
            )
        return self._rows(commits[0])

    def _rows(self, commit: _Commit, since: datetime | None = None) -> DataFrame:
        path = f"{self._folder.path}/{commit.name}"
        if since is None:
            return self.spark.read.schema(commit.schema).parquet(path)
        df = self.spark.read.schema(
            StructType(list(commit.schema)).add(_WATERMARK_DAY, "date")
        ).parquet(path)
        since_literal = sql_timestamp(since)
        return df.filter(
            f"{_WATERMARK_DAY} >= date({since_literal}) AND {self.marked_by} > {since_literal}"
        ).drop(_WATERMARK_DAY)

    def _writes_started(self) -> int:
        """Find the last reserved version by exponential search, which relies on versions having no gaps."""

        def is_unreserved(number: int) -> bool:
            return not self._folder.exists(
                f"{_STARTED_MARKER}/{_format_version(number)}"
            )

        upper_bound = 1
        while not is_unreserved(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unreserved
            )
            - 1
        )

    def _required_writes(self) -> list[_Commit]:
        if commits := self._live_writes():
            return commits
        raise FileNotFoundError(f"no table has been written at {self._folder.path}")

    def _live_writes(self) -> list[_Commit]:
        """Return the latest commit and its ancestors, oldest first."""
        commits = []
        versions_desc = map(_format_version, range(self._writes_started(), 0, -1))
        version = next(
            (
                version
                for version in versions_desc
                if self._folder.exists(f"{version}/{_COMMIT_FILE}")
            ),
            None,
        )
        while version:
            metadata = json.loads(self._folder.read_note(f"{version}/{_COMMIT_FILE}"))
            commits.append(
                _Commit(
                    version, StructType.fromJson(metadata.pop("schema")), **metadata
                )
            )
            version = metadata["follows"]
        return commits[::-1]

    def _write(
        self,
        rows: DataFrame,
        active_commits: list[_Commit],
        *,
        keep: int,
        batch: int | None = None,
        in_ranges: bool = False,
    ) -> None:
        """Commit ``rows`` on top of the first ``keep`` of ``active_commits``, superseding the rest."""
        last_batch_id = active_commits[-1].batch if active_commits else None
        if batch is None:
            batch = last_batch_id
        elif last_batch_id is not None and batch <= last_batch_id:
            return
        version = _format_version(self._writes_started() + 1)
        self._folder.write_note(f"{_STARTED_MARKER}/{version}", "")
        if self.marked_by:
            # Add the date column before sorting; adding it afterwards would cost an extra copy of every row.
            rows = rows.withColumn(_WATERMARK_DAY, F.col(self.marked_by).cast("date"))
        rows = self.layout.arrange(rows, across_files=keep == 0 and not in_ranges)
        schema = rows.drop(_WATERMARK_DAY).schema
        observation = Observation()
        if self.marked_by:
            rows = rows.observe(
                observation, F.max(self.marked_by).cast("string").alias("mark")
            )
        writer = rows.write.option(
            "parquet.dictionary.page.size", _DICTIONARY_BYTES
        ).partitionBy(self.layout.folders)
        writer.parquet(
            f"{self._folder.path}/{version}", compression=get_parquet_codec(self.spark)
        )
        metadata = {
            "schema": schema.jsonValue(),
            "follows": active_commits[keep - 1].name if keep else None,
            "batch": batch,
            "mark": observation.get["mark"] if self.marked_by else None,
        }
        self._folder.write_note(f"{version}/{_COMMIT_FILE}", json.dumps(metadata))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per ``key`` that supports upserts. Key comparison is null-safe.

    An upsert writes only the incoming rows. Reads drop superseded rows with an anti join, which
    avoids shuffling the base data while the upserts are small. Large upserts are merged with the
    base in a single shuffle. Beyond ``compact_after`` commits, the most recent ones are compacted.

    Conflicts are last-write-wins unless ``newest_by`` names ordering columns. In that case the row with
    the highest values wins regardless of arrival order, and replaying a row has no effect.
    An upsert must never decrease a key's ``marked_by`` value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        newest_by: Sequence[str] = (),
        layout: Layout = Layout(),
        marked_by: str | None = None,
        compact_after: int = 24,
    ):
        super().__init__(spark, path, layout, marked_by)
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.compact_after = compact_after

    def upsert(self, rows: DataFrame, batch: int | None = None) -> SchemaDiff:
        """Upsert ``rows``, which must be unique by key, and return the resulting schema changes.

        The table's schema evolves to match ``rows``: in existing rows, added columns are null,
        removed columns are dropped and columns whose type changed are cast.
        """
        commits = self._live_writes()
        self._write(rows, commits, keep=len(commits), batch=batch)
        if len(commits) >= self.compact_after:
            self.compact()
        return diff_schemas(
            commits[-1].schema if commits else rows.schema,
            rows.schema,
            self.layout.folders,
        )

    def compact(self) -> None:
        """Merge recent commits, starting from the oldest whose successors total at least a quarter of its size.

        A large table is therefore fully rewritten only after substantial updates or a schema change.
        """
        commits = self._live_writes()
        if len(commits) < 2:
            return
        sizes = [self._folder.size(commit.name) for commit in commits]
        keep = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= 4 * sum(sizes[index + 1 :])
            ),
            len(commits) - 2,
        )
        if len({commit.schema.simpleString() for commit in commits}) > 1:
            keep = 0
        self._write(self._combine(commits[keep:]), commits, keep=keep)

    def read_since(self, since: datetime | None) -> DataFrame:
        """Read rows with a watermark strictly after ``since``, or all rows if None. Older commits are not scanned."""
        if since is None:
            return self.read()
        commits = self._required_writes()
        commit_dfs = self._conformed(commits, since)
        recent_dfs = [
            df
            for commit, df in zip(commits, commit_dfs)
            if commit.reaches_beyond(to_naive_utc(since))
        ] or commit_dfs[-1:]
        return (
            self._winners(self._stacked(recent_dfs))
            if len(recent_dfs) > 1
            else recent_dfs[0]
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose keys are in ``keys_df``. Other rows are filtered at the scan, before any shuffle.

        If the table is clustered by its integer key, only the ranges around those keys are read.
        """
        unioned_df = self._stacked(self._conformed(self._required_writes()))
        if list(self.layout.cluster_by) == self.key[:1]:
            unioned_df = unioned_df.filter(build_range_predicate(keys_df, self.key[0]))
        key_expr = f"struct({', '.join(f'`{name}`' for name in self.key)})"
        return self._winners(
            self._by_keys(
                build_bloom_filter(keys_df, [key_expr])(unioned_df, key_expr),
                keys_df,
                "left_semi",
            )
        )

    def read_where(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return ``filter_fn(read())`` for a row filter, shuffling only keys that match it in some version."""
        commit_dfs = self._conformed(self._required_writes())
        if len(commit_dfs) == 1:
            return filter_fn(commit_dfs[0])
        return filter_fn(
            self.read_keys(
                materialize(filter_fn(union_all(commit_dfs)).select(self.key))
            )
        )

    def _combine(self, commits: list[_Commit]) -> DataFrame:
        base_df, *upsert_dfs = self._conformed(commits)
        if not upsert_dfs:
            return base_df
        updates_df = union_all(upsert_dfs)
        if updates_df.count() > _MAX_JOINED_KEYS:
            return self._winners(self._stacked([base_df, *upsert_dfs]))
        candidate_dfs = (
            [self._by_keys(base_df, updates_df, "left_semi"), *upsert_dfs]
            if self.newest_by
            else upsert_dfs
        )
        latest_df = (
            self._winners(self._stacked(candidate_dfs))
            if len(candidate_dfs) > 1
            else candidate_dfs[0]
        )
        return self._by_keys(base_df, updates_df, "left_anti").unionByName(latest_df)

    def _conformed(
        self, commits: list[_Commit], since: datetime | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per commit, with every later schema change applied in order."""
        return [
            reduce(
                conform,
                (later_commit.schema for later_commit in commits[index + 1 :]),
                self._rows(commit, since),
            )
            for index, commit in enumerate(commits)
        ]

    def _by_keys(self, rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_keys_df = keys_df.selectExpr(
            *(f"`{name}` AS `_key_{name}`" for name in self.key)
        )
        return rows.join(
            join_keys_df,
            F.expr(" AND ".join(f"`{name}` <=> `_key_{name}`" for name in self.key)),
            how,
        )

    @staticmethod
    def _stacked(dfs: list[DataFrame]) -> DataFrame:
        return union_all(
            df.selectExpr("*", f"{index} AS _write") for index, df in enumerate(dfs)
        )

    def _winners(self, unioned_df: DataFrame) -> DataFrame:
        sort_cols = [
            *map(F.desc, self.newest_by),
            F.asc("_write") if self.newest_by else F.desc("_write"),
        ]
        return first_per_key(unioned_df, self.key, sort_cols).drop("_write")
