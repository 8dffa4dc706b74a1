"""Export job that publishes five reports per store from downloaded orders.

Each wave (batch of stores) runs as one Spark job keyed by store, and no store can affect another's results.
"""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.common.actions import run_concurrently
from tillbook.common.frames import cached, estimated_bytes, union_all
from tillbook.common.scratch import materialize, scratch_scope
from tillbook.operators.downloads import check_pull_completeness
from tillbook.operators.lines import explode_order_lines
from tillbook.operators.orders import reported_orders
from tillbook.operators.quality import invalid_documents
from tillbook.operators.reports import (
    REPORT_SORT_KEYS,
    build_reports,
    build_range_partitioned_sku_detail,
    reconcile,
)
from tillbook.period import DEFAULT_PERIOD, Period
from tillbook.session import settings
from tillbook.sinks.report_folder import ReportFolder
from tillbook.sources.pages import (
    PageContent,
    split_page_content,
    filter_page_responses,
    explode_pages,
)

logger = logging.getLogger(__name__)

# Error counts by store, then by cause. Stores without errors are omitted.
ErrorCounts = Mapping[str, Mapping[str, int]]

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# Each task sorts its audit rows by store, which takes roughly ten times the on-disk size of their documents.
_MAX_PARTITION_BYTES = 32 * 2**20


@dataclass(frozen=True)
class ExportConfig:
    """Configuration for an export.

    ``name`` makes the export resumable: stores already published under this name and period are
    skipped. ``wave_starts`` lists the store names at which a new batch begins. Batches are published
    independently, so an interruption loses at most one batch, but each requires a pass over the input.
    ``output_names`` labels each store's output location. Stores that share an output name are never published.
    """

    stores: Sequence[str]
    period: Period = DEFAULT_PERIOD
    name: str | None = None
    wave_starts: Sequence[str] = ()
    output_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def identity(self) -> dict[str, str | None]:
        """The metadata recorded with each commit, used to identify this export when it resumes."""
        return {"name": self.name, "period": str(self.period)}

    def unfinished(self, folder: ReportFolder) -> list[str]:
        """Return the stores that this export has not yet published to ``folder``."""
        published = folder.published() if self.name else {}
        finished = {
            store
            for store, entry in published.items()
            if entry["export"] == self.identity
        }
        return sorted(set(self.stores) - finished)

    def name_clashes(self) -> ErrorCounts:
        """Return an error for each store whose output name is not unique."""
        name_counts = Counter(self.output_names.values())
        return {
            store: {"name_clash": 1}
            for store, name in self.output_names.items()
            if name_counts[name] > 1
        }

    def waves(self, stores: Sequence[str]) -> list[list[str]]:
        """Sort ``stores`` and split them into batches at ``wave_starts``."""
        batches: dict[int, list[str]] = {}
        for store in sorted(stores):
            batches.setdefault(
                sum(store >= start for start in self.wave_starts), []
            ).append(store)
        return list(batches.values())


@dataclass(frozen=True)
class ExportResult:
    """Per-store outcome of an export run. ``left_out`` counts non-fatal errors."""

    written: list[str]
    already_finished: list[str]
    failed: ErrorCounts
    left_out: ErrorCounts
    quarantine: str | None = None


def export_documents(
    documents: DataFrame,
    folder: ReportFolder,
    export: ExportConfig,
    strict: bool = False,
) -> ExportResult:
    """Publish reports from the valid documents and record how many invalid ones were excluded, regardless of date.

    With ``strict``, any invalid document fails its store instead, leaving that store's previous output in place.
    """
    error_counts = _count_errors_by_store(
        _document_errors(documents.filter(col("store").isin(export.unfinished(folder))))
    )
    return _publish(documents, folder, export, error_counts, strict)


@scratch_scope()
def export_download(
    download: DataFrame, folder: ReportFolder, export: ExportConfig
) -> ExportResult:
    """Publish the stores whose downloads pass validation and reject the rest.

    Any corrupt page, incomplete pull or invalid document fails its store, regardless of date. ``download``
    holds either raw responses or landed pages; the latter have no cursors to check.
    """
    download = download.filter(col("store").isin(export.unfinished(folder)))
    content = _parse_and_materialize(download)
    errors_df = _page_errors(content)
    if _is_raw(download):
        incomplete_pulls = check_pull_completeness(download).filter("NOT is_complete")
        errors_df = union_all(
            [
                errors_df,
                incomplete_pulls.selectExpr("store", "'incomplete_pull' AS cause"),
            ]
        )
    return _publish(
        content.documents,
        folder,
        export,
        _count_errors_by_store(errors_df),
        strict=True,
    )


@scratch_scope()
def export_with_quarantine(
    download: DataFrame, folder: ReportFolder, export: ExportConfig
) -> ExportResult:
    """Write corrupt pages and invalid documents to a new quarantine directory and publish the rest."""
    quarantine_path = (
        f"{folder.path}/quarantine/run-{folder.next_run()}-{uuid.uuid4().hex[:8]}"
    )
    content = _parse_and_materialize(
        download.filter(col("store").isin(export.unfinished(folder)))
    )
    quarantine_tables = {
        "corrupt_pages": content.corrupt_pages,
        "invalid_documents": invalid_documents(content.documents),
    }
    writes = [
        partial(df.write.parquet, f"{quarantine_path}/{name}")
        for name, df in quarantine_tables.items()
    ]
    run_concurrently(download.sparkSession, writes)
    result = _publish(
        content.documents,
        folder,
        export,
        _count_errors_by_store(_page_errors(content)),
        strict=False,
    )
    return replace(result, quarantine=quarantine_path)


def _publish(
    documents: DataFrame,
    folder: ReportFolder,
    export: ExportConfig,
    error_counts: ErrorCounts,
    strict: bool,
) -> ExportResult:
    folder.finish_moves()
    unfinished = export.unfinished(folder)
    name_conflicts = export.name_clashes()
    rejected = [
        store
        for store in unfinished
        if store in name_conflicts or (strict and store in error_counts)
    ]
    failed = {
        store: {**name_conflicts.get(store, {}), **error_counts.get(store, {})}
        for store in rejected
    }
    pending = [store for store in unfinished if store not in failed]
    nonfatal_errors = {
        store: error_counts[store] for store in pending if store in error_counts
    }
    for store, causes in failed.items():
        logger.warning("%s is not exported: %s", store, causes)
    for store, causes in nonfatal_errors.items():
        logger.warning("%s is exported without: %s", store, causes)
    if unfinished:
        run = folder.begin_run()
        publish = partial(
            folder.publish,
            run=run,
            labels=export.output_names,
            export=export.identity,
            failed=failed,
        )
        partition_conf = {
            _MAX_PARTITION_BYTES_CONF: folder.spark.conf.get(
                _MAX_PARTITION_BYTES_CONF, None
            )
            or str(_MAX_PARTITION_BYTES)
        }
        for batch in export.waves(pending):
            reports = _build_partitioned_reports(
                documents.filter(col("store").isin(batch)), export.period
            )
            # Cache only the aggregates. Each report reads just the document columns it needs, which
            # is cheaper than caching the full documents on the executors.
            with (
                settings(folder.spark, partition_conf),
                cached(reports["weekly_summary"]) as summary,
                cached(reports["sku_weekly_detail"]) as detail,
            ):
                reports["reconciliation"] = reconcile(summary, detail)
                publish(
                    reports,
                    batch,
                    left_out={
                        store: nonfatal_errors[store]
                        for store in batch
                        if store in nonfatal_errors
                    },
                )
        if not pending:
            publish({}, [], left_out={})
    return ExportResult(
        pending, sorted(set(export.stores) - set(unfinished)), failed, nonfatal_errors
    )


def _build_partitioned_reports(
    documents: DataFrame, period: Period
) -> dict[str, DataFrame]:
    """Build the five reports, partitioned for writing.

    Audit rows are written by the task that reads their documents, one file per store. They are rebalanced by
    store first only when the input is smaller than one split, since each task would otherwise write tiny files.
    """
    reports = build_reports(documents, period)
    if estimated_bytes(documents) < _MAX_PARTITION_BYTES:
        return reports | {
            name: reports[name].hint("rebalance", "store")
            for name in reports.keys() - REPORT_SORT_KEYS
        }
    return reports | {
        "sku_weekly_detail": build_range_partitioned_sku_detail(
            explode_order_lines(reported_orders(documents, period))
        )
    }


def _document_errors(documents: DataFrame) -> DataFrame:
    return invalid_documents(documents).selectExpr("store", "reason AS cause")


def _page_errors(content: PageContent) -> DataFrame:
    return union_all(
        [
            content.corrupt_pages.selectExpr("store", "'corrupt_page' AS cause"),
            _document_errors(content.documents),
        ]
    )


def _count_errors_by_store(errors_df: DataFrame) -> ErrorCounts:
    error_counts: dict[str, dict[str, int]] = {}
    for store, cause, count in sorted(
        errors_df.groupBy("store", "cause").count().collect()
    ):
        error_counts.setdefault(store, {})[cause] = count
    return error_counts


def _is_raw(download: DataFrame) -> bool:
    return "http_status" in download.columns


def _parse_and_materialize(download: DataFrame) -> PageContent:
    """Parse the JSON into a columnar table, so that each check and report reads only the fields it needs."""
    pages = (
        filter_page_responses(download).select(
            "store", "response_id", "fetched_at", "body"
        )
        if _is_raw(download)
        else download
    )
    return split_page_content(materialize(explode_pages(pages)))
