"""Parquet tables that are updated incrementally, one batch at a time.

A table is range-partitioned on a key that increases over time, such as the order id or the week. A batch adds one
folder to each partition it affects and reads only those partitions. Small folders are merged by tiered compaction,
so each row is rewritten a logarithmic number of times and no batch rewrites the whole table.

Batch ids increase from 0, and a batch that is already committed is skipped. Each batch reads the snapshot of every
table from before that batch. Together these make retries idempotent, even if the first attempt failed partway through
updating several tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from tillbook.common.frames import first_per_group, join_null_safe, union_all
from tillbook.common.scratch import materialize, scratch_scope
from tillbook.functions.columns import named_exprs
from tillbook.sinks.commits import Commit, CommitLog

COMPACTION_THRESHOLD = 32
# Session config for the size of each partition's id range in a new table. Date and timestamp keys partition by week.
IDS_PER_PARTITION_KEY = "spark.tillbook.idsPerPartition"
_DEFAULT_IDS_PER_PARTITION = 2**26

_BATCH, _MERGE = "batch", "merge"
_PARTITION_COLUMN = "part"
_PARTITION_EXPR_BY_TYPE = {
    "bigint": "{key} DIV {ids}",
    "date": "unix_date({key}) DIV 7",
    "timestamp": "unix_seconds({key}) DIV (7 * 24 * 3600)",
}

# Maps each partition to its (commit folder, tier) pairs, oldest first. The tier counts how often rows were compacted.
Layout = dict[str, list[tuple[str, int]]]
# Commit metadata: the last ``batch`` and its ``notes``, the ``schema``, the ``ids`` per partition and the ``layout``.
State = dict[str, Any]
Reader = Callable[[State, Layout], DataFrame]


class AppendTable:
    """An append-only table that commits each batch exactly once.

    ``sorted_by`` is the non-null id, date or timestamp column used for range partitioning. If omitted, the table has a
    single partition, which suits tables whose size is bounded by the number of calendar periods. A partition's latest
    folders are compacted when more than ``compact_after`` of them are in the same tier.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sorted_by: str | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.sorted_by = sorted_by
        self.compact_after = compact_after
        self._commits = CommitLog(spark, path)

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return self._state().get("batch", -1)

    def has(self, batch: int) -> bool:
        """Return whether the batch is already committed."""
        return self.last_batch() >= batch

    def append(self, batch: int, df: DataFrame, **notes: Any) -> None:
        """Append a batch unless it is already committed, storing ``notes`` in the commit metadata."""
        state = self._state()
        if state.get("batch", -1) >= batch:
            return
        ids_per_partition = state.get("ids") or int(
            self.spark.conf.get(IDS_PER_PARTITION_KEY, str(_DEFAULT_IDS_PER_PARTITION))
        )
        state = {
            "layout": {},
            **state,
            "batch": batch,
            "notes": notes,
            "schema": df.schema.jsonValue(),
            "ids": ids_per_partition,
        }
        state = self._commit(_BATCH, state, df, replacing={})
        while to_compact := self._piled_up(state["layout"]):
            state = self._commit(
                _MERGE, state, self._current(state, to_compact), replacing=to_compact
            )

    def compact(self) -> None:
        """Compact each multi-folder partition into one folder, so that reading the table is a plain scan."""
        state = self._state()
        if to_compact := {
            part: folders
            for part, folders in state.get("layout", {}).items()
            if len(folders) > 1
        }:
            self._commit(
                _MERGE, state, self._current(state, to_compact), replacing=to_compact
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``."""
        state = self._filled_state(before)
        return self._shown(self._current(state, state["layout"]))

    def matching(
        self, keys_df: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on ``keys``, reading only the relevant partitions.

        ``keys`` must include ``sorted_by``. ``keys_df`` is evaluated twice, so it should be cheap or materialized.
        """
        return self._shown(
            self._having_keys(self._current, self._filled_state(before), keys_df, keys)
        )

    def between(self, low: str, high: str) -> DataFrame:
        """Return the rows with ``sorted_by`` between two SQL literals, inclusive, using partition pruning."""
        state = self._filled_state()
        min_part, max_part = self.spark.sql(
            f"SELECT {self._partition(state, low)}, {self._partition(state, high)}"
        ).first()
        layout = {
            part: folders
            for part, folders in state["layout"].items()
            if min_part <= int(part) <= max_part
        }
        return self._shown(
            self._current(state, layout).filter(
                f"{self.sorted_by} BETWEEN {low} AND {high}"
            )
        )

    def written(self, batch: int) -> DataFrame:
        """Return the rows written by the given batch."""
        commit = next(
            entry
            for entry in self._commits.newest_first()
            if (entry.record["batch"], entry.kind) == (batch, _BATCH)
        )
        return self._shown(self._scan(commit.record, _get_added_layout(commit)))

    def notes(self, before: int) -> State:
        """Return the ``notes`` metadata of the last batch preceding ``before``."""
        return self._state(before).get("notes", {})

    def superseded(self) -> list[str]:
        """List paths not needed by the table or a retry of its last batch. Delete them only while no batch runs."""
        commits = list(self._commits.newest_first())
        num_retained = (
            sum(
                commit.record["batch"] == commits[0].record["batch"]
                for commit in commits
            )
            + 1
        )
        live_paths = {
            path
            for commit in commits[:num_retained]
            for path in self._paths(commit.record["layout"])
        }
        obsolete_paths = [
            self._commits.record_path(commit.path) for commit in commits[num_retained:]
        ]
        for folder in self._commits.folders():
            part_paths = [
                f"{folder}/{_PARTITION_COLUMN}={part}"
                for part in self._parts_in(folder)
            ]
            obsolete_paths += (
                [folder]
                if live_paths.isdisjoint(part_paths)
                else [path for path in part_paths if path not in live_paths]
            )
        return obsolete_paths

    def _state(self, before: int | None = None) -> State:
        """Return the latest commit metadata, optionally preceding batch ``before``, or ``{}`` if there is none."""
        records = (commit.record for commit in self._commits.newest_first())
        return next(
            (
                record
                for record in records
                if before is None or record["batch"] < before
            ),
            {},
        )

    def _filled_state(self, before: int | None = None) -> State:
        if state := self._state(before):
            return state
        raise FileNotFoundError(f"no batch has been written to {self._commits.path}")

    def _partition(self, state: State, value: str | None = None) -> str:
        """Build the SQL expression for the partition number of a row, or of a given sort key ``value``."""
        if not self.sorted_by:
            return "0"
        key_type = StructType.fromJson(state["schema"])[
            self.sorted_by
        ].dataType.simpleString()
        return _PARTITION_EXPR_BY_TYPE[key_type].format(
            key=value or self.sorted_by, ids=state["ids"]
        )

    def _having_keys(
        self, reader: Reader, state: State, keys_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        layout, in_range = state["layout"], lit(True)
        if self.sorted_by:
            pruning_exprs = (
                f"collect_set({self._partition(state)})",
                f"min({self.sorted_by})",
                f"max({self.sorted_by})",
            )
            parts, low, high = (
                keys_df.selectExpr(*pruning_exprs).toArrow().to_pylist()[0].values()
            )
            layout = _select_partitions(layout, parts)
            in_range = col(self.sorted_by).between(low, high)
        return join_null_safe(
            reader(state, layout).filter(in_range),
            keys_df.select(*keys),
            keys,
            "left_semi",
        )

    def _piled_up(self, layout: Layout) -> Layout:
        """Return each partition's latest same-tier folders if their count exceeds the compaction threshold."""
        to_compact = {}
        for part, folders in layout.items():
            num_in_tier = len(
                list(
                    takewhile(
                        lambda folder: folder[1] == folders[-1][1], reversed(folders)
                    )
                )
            )
            if num_in_tier > self.compact_after:
                to_compact[part] = folders[-num_in_tier:]
        return to_compact

    def _commit(
        self, kind: str, state: State, df: DataFrame, replacing: Layout
    ) -> State:
        """Commit ``df`` and return the new state. ``replacing`` lists the trailing folders it supersedes, if any."""
        staging_path = self._commits.draft(kind)
        partitioned_df = df.withColumn(_PARTITION_COLUMN, expr(self._partition(state)))
        if self.sorted_by:
            partitioned_df = partitioned_df.hint(
                "rebalance", _PARTITION_COLUMN
            ).sortWithinPartitions(_PARTITION_COLUMN, self.sorted_by)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(staging_path)
        layout = {
            part: folders[: len(folders) - len(replacing.get(part, []))]
            for part, folders in state["layout"].items()
        }
        for part in self._parts_in(staging_path):
            tier = max((tier + 1 for _, tier in replacing.get(part, [])), default=0)
            layout.setdefault(part, []).append((staging_path.rpartition("/")[2], tier))
        state = {**state, "layout": layout}
        self._commits.seal(staging_path, state)
        return state

    def _parts_in(self, folder: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self._commits.files.names_in(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _paths(self, layout: Layout) -> list[str]:
        return [
            f"{self._commits.path}/{name}/{_PARTITION_COLUMN}={part}"
            for part, folders in layout.items()
            for name, _ in folders
        ]

    def _scan(self, state: State, layout: Layout) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        paths = self._paths(layout)
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(self, state: State, layout: Layout) -> DataFrame:
        """Read the folders in ``layout``, excluding rows superseded within those folders."""
        return self._scan(state, layout)

    def _shown(self, df: DataFrame) -> DataFrame:
        """Convert stored rows to the view exposed to readers."""
        return df


class KeyedTable(AppendTable):
    """A table that upserts or deletes all rows for each key in a batch. ``sorted_by`` must be a key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        super().__init__(spark, path, sorted_by, compact_after)
        self.keys = list(keys)

    def replace(
        self, batch: int, df: DataFrame, delete_where: str = "false", **notes: Any
    ) -> None:
        """Upsert ``df``, replacing all existing rows for its keys. Rows matching ``delete_where`` are tombstones."""
        self.append(
            batch,
            df.select(
                "*", *named_exprs(_batch=f"{batch}L", _deleted=f"({delete_where})")
            ),
            **notes,
        )

    def lookup(self, batch: int, df: DataFrame) -> DataFrame:
        """Look up the keys of ``df`` in the snapshot preceding ``batch``. ``df`` must have the table's columns."""
        return (
            self.matching(df, self.keys, batch) if self._state(batch) else df.limit(0)
        )

    def newer(self, batch: int, df: DataFrame) -> DataFrame:
        """Return the row with the highest ``version`` per key, if the key is new or its stored version is lower.

        ``df`` is evaluated once.
        """
        latest_df = first_per_group(df, self.keys, [desc("version")])
        if not (state := self._state(batch)):
            return latest_df
        latest_df = materialize(latest_df)
        # Versions increase monotonically, so superseded rows do not need to be filtered out first.
        stored_df = self._having_keys(self._scan, state, latest_df, self.keys)
        versions_df = stored_df.groupBy(*self.keys).agg(
            *named_exprs(_stored="max(version)")
        )
        joined_df = join_null_safe(latest_df, versions_df, self.keys, "left")
        return joined_df.filter("_stored IS NULL OR version > _stored").drop("_stored")

    @scratch_scope()
    def adjust(
        self,
        batch: int,
        additions_df: DataFrame,
        retractions_df: DataFrame,
        support: str,
    ) -> None:
        """Apply additions and retractions to a table of sums, updating only the affected keys.

        ``support`` is the column that counts a row's contributing records; the row is deleted when it reaches 0.
        """
        if self.has(batch):
            return
        metric_types = {
            name: sql_type
            for name, sql_type in additions_df.dtypes
            if name not in self.keys
        }
        sum_exprs = named_exprs(
            **{
                name: f"CAST(sum({name}) AS {sql_type})"
                for name, sql_type in metric_types.items()
            }
        )
        negated_df = retractions_df.select(
            *self.keys, *named_exprs(**{name: f"-{name}" for name in metric_types})
        )
        changes_df = materialize(union_all([additions_df, negated_df]))
        adjusted_df = (
            union_all([changes_df, self.lookup(batch, changes_df)])
            .groupBy(*self.keys)
            .agg(*sum_exprs)
        )
        self.replace(batch, adjusted_df, delete_where=f"{support} = 0")

    def _current(self, state: State, layout: Layout) -> DataFrame:
        # Only multi-folder partitions need merge-on-read. Their oldest folder, by far the largest, supersedes no rows.
        compacted_df = self._scan(
            state,
            {part: folders for part, folders in layout.items() if len(folders) == 1},
        )
        to_merge = {
            part: folders for part, folders in layout.items() if len(folders) > 1
        }
        if not to_merge:
            return compacted_df
        updates_df = self._scan(
            state, {part: folders[1:] for part, folders in to_merge.items()}
        )
        last_batch_df = updates_df.groupBy(*self.keys).agg(
            *named_exprs(_last_batch="max(_batch)")
        )
        joined_df = join_null_safe(
            self._scan(state, to_merge), last_batch_df, self.keys, "left"
        )
        merged_df = joined_df.filter(
            "_last_batch IS NULL OR _batch = _last_batch"
        ).drop("_last_batch")
        return (
            merged_df
            if len(to_merge) == len(layout)
            else union_all([merged_df, compacted_df])
        )

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").drop("_batch", "_deleted")


def _select_partitions(layout: Layout, parts: Iterable[int]) -> Layout:
    return {part: layout[part] for part in map(str, parts) if part in layout}


def _get_added_layout(commit: Commit) -> Layout:
    name = commit.path.rpartition("/")[2]
    return {
        part: folders[-1:]
        for part, folders in commit.record["layout"].items()
        if folders[-1][0] == name
    }
