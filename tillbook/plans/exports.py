"""Export queries. Each publishes its reports and builds its result by reading the files back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.common.frames import cast_decimals_to_double, create_local_df, union_all
from tillbook.common.scratch import materialize, create_scratch_dir
from tillbook.functions.columns import named_exprs
from tillbook.jobs import export, follow_up, spec_export
from tillbook.operators.reports import compute_control_totals
from tillbook.operators.versions import get_current_documents
from tillbook.period import Period
from tillbook.plans import inputs
from tillbook.sinks.report_folder import ReportFolder
from tillbook.sources.tables import output_names, read_table, get_store_names

_ROW_COUNT_COLUMNS = {
    "summary_rows": "weekly_summary",
    "sku_rows": "sku_weekly_detail",
    "reconciliation_rows": "reconciliation",
    "order_rows": "order_audit",
    "line_rows": "line_audit",
}
_NEW_YORK_SPRING_PERIOD = Period(
    datetime(2026, 1, 1), datetime(2026, 5, 31, 23, 59, 59), "America/New_York"
)


def export_store_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only_stores: Sequence[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Export reports for each listed store from its downloaded pages, rejecting stores with invalid downloads.

    Returns each report's status and control totals. Totals are null for rejected stores.
    """
    stores = inputs.stores(spark, data_dir)
    if only_stores is not None:
        stores = stores.filter(col("store").isin(list(only_stores)))
    folder = ReportFolder(spark, output or create_scratch_dir(spark))
    config = export.ExportConfig(
        get_store_names(stores), period or inputs.period(spark)
    )
    result = export.export_download(inputs.responses(spark, data_dir), folder, config)
    metrics = {
        metric: f"if(is_written, {metric}, NULL)"
        for metric in ("row_count", "net_units", "net_sales")
    }
    return cast_decimals_to_double(
        compute_control_totals(folder.read_all(result.written), stores)
        .withColumn("is_written", col("store").isin(result.written))
        .select(
            "store",
            "report",
            "sheet_number",
            *named_exprs(status="if(is_written, 'written', 'failed')", **metrics),
        )
    )


def export_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export reports, quarantining invalid pages and documents, and return the published reconciliation."""
    responses = inputs.responses(spark, data_dir)
    folder = ReportFolder(spark, output or create_scratch_dir(spark))
    export.export_with_quarantine(
        responses,
        folder,
        export.ExportConfig(get_store_names(responses), inputs.period(spark)),
    )
    return cast_decimals_to_double(folder.read("reconciliation").drop("explanation"))


def export_reports_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the reports as CSV for spreadsheet users and return the SKU detail, whose text must round-trip."""
    documents = inputs.documents(spark, data_dir)
    folder = ReportFolder(spark, output or create_scratch_dir(spark), "csv")
    export.export_documents(
        documents,
        folder,
        export.ExportConfig(get_store_names(documents), inputs.period(spark)),
    )
    return cast_decimals_to_double(folder.read("sku_weekly_detail"))


def export_current_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish reports from each order's latest version, picking up later refunds without re-downloading.

    Returns the control totals of the published files.
    """
    stores = inputs.stores(spark, data_dir)
    folder = ReportFolder(spark, output or create_scratch_dir(spark))
    current_docs = materialize(
        get_current_documents(
            inputs.documents(spark, data_dir), inputs.updates(spark, data_dir)
        )
    )
    export.export_documents(
        current_docs,
        folder,
        export.ExportConfig(get_store_names(stores), inputs.period(spark)),
    )
    return cast_decimals_to_double(compute_control_totals(folder.read_all(), stores))


def publish_named_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_period: Period = _NEW_YORK_SPRING_PERIOD,
) -> DataFrame:
    """Publish each store under its output name, then republish in strict mode for ``second_period``.

    Returns each store's status in the second run and a summary of its published reports afterwards.
    """
    documents = inputs.documents(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    folder = ReportFolder(spark, output or create_scratch_dir(spark))
    names = output_names(stores)
    config = export.ExportConfig(list(names), inputs.period(spark), output_names=names)
    export.export_documents(documents, folder, config)
    failures = export.export_documents(
        documents, folder, replace(config, period=second_period), strict=True
    ).failed
    status_rows = []
    for store, name in names.items():
        error_counts = dict(failures.get(store, {}))
        status = (
            "name_clash"
            if error_counts.pop("name_clash", 0)
            else "refused" if error_counts else "replaced"
        )
        status_rows.append((store, name, status, sum(error_counts.values())))
    latest = (
        folder.read("order_audit")
        .groupBy("store")
        .agg(*named_exprs(last_created_local="max(created_at_paris)"))
    )
    return (
        create_local_df(
            spark,
            status_rows,
            "store STRING, output_name STRING, status STRING, invalid_documents BIGINT",
        )
        .join(_count_report_rows(folder, stores), "store")
        .join(latest, "store", "left")
    )


def export_revision_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the reports before and after applying the change feed, and return the rows that differ."""
    output = output or create_scratch_dir(spark)
    documents = inputs.documents(spark, data_dir)
    current_docs = materialize(
        get_current_documents(documents, inputs.updates(spark, data_dir))
    )
    old_folder = ReportFolder(spark, f"{output}/earlier")
    new_folder = ReportFolder(spark, f"{output}/later")
    for folder, df in ((old_folder, documents), (new_folder, current_docs)):
        export.export_documents(
            df, folder, export.ExportConfig(get_store_names(df), inputs.period(spark))
        )
    return cast_decimals_to_double(
        follow_up.compare_exports(old_folder, new_folder, f"{output}/differences")
    )


def export_by_spec(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a weekly summary per export spec in a single pass, using each spec's time zone and date range."""
    specs = read_table(spark, data_dir, "export_specs")
    path = output or create_scratch_dir(spark)
    return cast_decimals_to_double(
        spec_export.export_by_spec(inputs.documents(spark, data_dir), specs, path)
    )


def rerun_replace_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_store: str = "m",
    rerun_start: datetime = datetime(2026, 3, 1),
) -> DataFrame:
    """Export all stores, then simulate a correction by rerunning from ``from_store`` onward with a later start.

    Returns published row counts per store, report and week. A rerun fully overwrites a store's earlier output.
    """
    documents = inputs.documents(spark, data_dir)
    stores = get_store_names(inputs.stores(spark, data_dir))
    folder = ReportFolder(spark, output or create_scratch_dir(spark))
    rerun_stores = [store for store in stores if store >= from_store]
    rerun_config = export.ExportConfig(
        rerun_stores, replace(inputs.period(spark), start=rerun_start)
    )
    export.export_documents(
        documents, folder, export.ExportConfig(stores, inputs.period(spark))
    )
    export.export_documents(documents, folder, rerun_config)
    reports = folder.read_all()
    weeks = union_all(
        df.selectExpr("store", f"'{name}' AS report", "week")
        for name, df in reports.items()
    )
    return weeks.groupBy(*weeks.columns).agg(*named_exprs(row_count="count(*)"))


class _SimulatedOutageError(Exception):
    """Raised to simulate a storage failure when testing export recovery."""


class _FailingExportFolder(ReportFolder):
    """A report folder that fails all writes except the weekly summary for stores from ``from_store`` onward."""

    def __init__(self, spark: SparkSession, path: str, from_store: str) -> None:
        super().__init__(spark, path)
        self.from_store = from_store

    def write_dataset(
        self,
        report: str,
        df: DataFrame,
        store_dirs: Mapping[str, str],
        staging_dir: str,
    ) -> None:
        if report != "weekly_summary" and max(store_dirs) >= self.from_store:
            raise _SimulatedOutageError(report)
        super().write_dataset(report, df, store_dirs, staging_dir)


def resume_store_exports(
    spark: SparkSession, data_dir: str, output: str | None = None, from_store: str = "m"
) -> DataFrame:
    """Test recovery by failing an export during its second batch of stores and then rerunning it.

    Returns the run in which each store completed and the row counts of its published reports.
    """
    output = output or create_scratch_dir(spark)
    documents = inputs.documents(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    config = export.ExportConfig(
        get_store_names(stores),
        inputs.period(spark),
        name="recovery drill",
        wave_starts=[from_store],
    )
    with suppress(_SimulatedOutageError):
        export.export_documents(
            documents, _FailingExportFolder(spark, output, from_store), config
        )
    folder = ReportFolder(spark, output)
    export.export_documents(documents, folder, config)
    return (
        folder.status()
        .selectExpr("store", "run AS finished_in_run")
        .join(_count_report_rows(folder, stores), "store")
    )


def _count_report_rows(folder: ReportFolder, stores: DataFrame) -> DataFrame:
    aggs = {
        column: f"sum(if(report = '{report}', row_count, 0))"
        for column, report in _ROW_COUNT_COLUMNS.items()
    }
    return (
        compute_control_totals(folder.read_all(), stores)
        .groupBy("store")
        .agg(*named_exprs(**aggs))
    )
