"""Incremental jobs that update the stored county tables from unprocessed deliveries.

A delivery is the set of lines with the same ``delivered_on``. Progress is tracked per file, so a
delivery's files may arrive across several runs, even after files with later dates.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lag,
    lead,
    map_from_entries,
    struct,
    try_element_at,
)

from crestline.concurrency import meanwhile
from crestline.jobs.common import run_on_table
from crestline.operators.peaks import latest_per_key
from crestline.plans.counties import (
    MONTHS,
    PLACE_COLUMNS,
    build_monthly_vector,
    get_peak_month,
)
from crestline.sinks.documents import append_once
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout, read_or_empty
from crestline.sources import feeds
from crestline.sources.lines import (
    list_delivered_files,
    assign_line_ids,
    read_delivered_files,
)
from crestline.sources.location import Source
from crestline.storage import materialize

DELIVERIES_PER_COMMIT = 12

_REPORT_SCHEMA = (
    "state string, county string, day date, cases bigint, deaths bigint, line_id bigint,"
    " delivered_on date"
)
_PEAK_MONTH_SCHEMA = "county string, month int, by_month array<bigint>"
_DELTA_SCHEMA = "county string, delivered_on date, by_month array<bigint>"
_CHANGELOG_SCHEMA = (
    "county string, delivered_on date, month int, previous_month int, commit bigint"
)
_FILE_KEY_COLUMNS = ["delivered_on", "file_name"]


def process_new_files(
    spark: SparkSession,
    source: Source,
    layout: OutputLayout,
    through: str | None,
    per_commit: int,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch(lines, commit)`` on unprocessed files dated on or before ``through``.

    Each commit covers up to ``per_commit`` delivery dates, oldest first, so a backlog takes only a
    few batches. Files are marked as processed only after their batch succeeds. A retry therefore
    reuses the same commit number and overwrites the output of the interrupted attempt.
    """
    processed_files = KeyedTable(
        spark,
        layout.state("files"),
        "delivered_on date, file_name string",
        _FILE_KEY_COLUMNS,
    )
    files = list_delivered_files(spark, source)
    if through is not None:
        files = files.filter(
            col("delivered_on") <= datetime.date.fromisoformat(through)
        )
    pending = materialize(files.join(processed_files.read(), _FILE_KEY_COLUMNS, "anti"))
    dates = sorted(
        row.delivered_on for row in pending.select("delivered_on").distinct().collect()
    )
    for start in range(0, len(dates), per_commit):
        files = pending.filter(
            col("delivered_on").isin(dates[start : start + per_commit])
        )
        commit = processed_files.next_commit()
        process_batch(read_delivered_files(spark, source, files), commit)
        processed_files.upsert(files, commit)


def get_report_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the :func:`run_report_upsert` table of the latest report per place and day."""
    return KeyedTable(
        spark,
        OutputLayout(output).result,
        _REPORT_SCHEMA,
        ["day", *PLACE_COLUMNS],
        merge=_get_latest_reports,
    )


def run_report_upsert(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    through: str | None = None,
    per_commit: int = DELIVERIES_PER_COMMIT,
) -> DataFrame:
    """Upsert new deliveries into the county report table, keeping the latest line per key."""
    layout = OutputLayout.claim(spark, output, "report-upsert")
    table = get_report_table(spark, output)
    last_ids = KeyedTable(
        spark,
        layout.state("last_ids"),
        "delivered_on date, last_id bigint",
        ["delivered_on"],
    )

    def upsert_batch(lines: DataFrame, commit: int) -> None:
        if "line_id" not in lines.columns:
            lines = _assign_line_ids(lines, last_ids, commit)
        with meanwhile(
            append_once, feeds.COUNTY_REPORTS.rejects(lines), layout.rejects, commit
        ):
            table.upsert(_get_latest_reports(feeds.COUNTY_REPORTS.parse(lines)), commit)

    process_new_files(spark, source, layout, through, per_commit, upsert_batch)
    return table.read()


def get_peak_month_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the :func:`run_month_refresh` table of each county's peak month and monthly totals."""
    return KeyedTable(
        spark, OutputLayout(output).result, _PEAK_MONTH_SCHEMA, ["county"]
    )


def run_month_refresh(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    through: str | None = None,
    per_commit: int = DELIVERIES_PER_COMMIT,
) -> DataFrame:
    """Add new deliveries to each county's monthly totals and log every change of peak month.

    A late-arriving file can invalidate changelog records on or after its delivery date. Each
    affected date gets a superseding record; one with ``month == previous_month`` is a retraction.
    """
    layout = OutputLayout.claim(spark, output, "month-refresh")
    peak_table = get_peak_month_table(spark, output)
    changelog_path = layout.folder("changes")
    key_columns = ["county", "delivered_on"]
    stored_deltas = KeyedTable(
        spark, layout.state("added"), _DELTA_SCHEMA, key_columns, merge=_sum_deltas
    )

    def refresh_peak_months(lines: DataFrame, commit: int) -> None:
        new_deltas = materialize(
            feeds.COUNTIES_RAW.parse(lines)
            .groupBy(*key_columns)
            .agg(build_monthly_vector("month", "count").alias("by_month"))
        )
        previous_deltas = stored_deltas.lookup(
            new_deltas.select("county"), before=commit
        )
        history = materialize(
            _build_peak_month_history(_sum_deltas(previous_deltas.union(new_deltas)))
        )
        with (
            meanwhile(stored_deltas.upsert, new_deltas, commit),
            meanwhile(
                append_once,
                _diff_changelog(history, _build_peak_month_history(previous_deltas)),
                changelog_path,
                commit,
            ),
        ):
            peak_table.upsert(history.filter("is_latest"), commit)

    process_new_files(spark, source, layout, through, per_commit, refresh_peak_months)
    month_columns = ["month", "previous_month"]
    return _get_peak_month_changes(
        latest_per_key(
            read_or_empty(spark, changelog_path, _CHANGELOG_SCHEMA),
            key_columns,
            month_columns,
            "commit",
        )
    )


def county_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county reports after all deliveries, including late arrivals and corrections."""
    return run_on_table(run_report_upsert, spark, data_dir, "county_lines")


def county_peak_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery that first set or changed a county's peak month."""
    return run_on_table(run_month_refresh, spark, data_dir, "county_lines")


def _assign_line_ids(
    raw_lines: DataFrame, last_ids: KeyedTable, commit: int
) -> DataFrame:
    """Assign line IDs that continue from each delivery date's last ID, and store the new maxima."""
    # The map has one entry per delivery date, so it stays small.
    last_id_by_date = map_from_entries(collect_list(struct("delivered_on", "last_id")))
    last_id = try_element_at(
        last_ids.read(before=commit).agg(last_id_by_date).scalar(), "delivered_on"
    )
    lines = assign_line_ids(raw_lines, after_id=last_id)
    last_ids.upsert(
        lines.groupBy("delivered_on").agg(F.max("line_id").alias("last_id")), commit
    )
    return lines


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    return latest_per_key(
        reports, [*PLACE_COLUMNS, "day"], ["cases", "deaths", "line_id", "delivered_on"]
    )


def _sum_deltas(added: DataFrame) -> DataFrame:
    monthly_totals = array(*(expr(f"sum(by_month[{month - 1}])") for month in MONTHS))
    return added.groupBy("county", "delivered_on").agg(monthly_totals.alias("by_month"))


def _build_peak_month_history(added: DataFrame) -> DataFrame:
    """Compute running totals and the current and previous peak month per county and delivery."""
    county_window = Window.partitionBy("county").orderBy("delivered_on")
    running_totals = array(
        *(expr(f"sum(by_month[{month - 1}])").over(county_window) for month in MONTHS)
    )
    return (
        added.withColumn("by_month", running_totals)
        .withColumn("month", get_peak_month(col("by_month")))
        .withColumns(
            {
                "previous_month": lag("month").over(county_window),
                "is_latest": lead("delivered_on").over(county_window).isNull(),
            }
        )
    )


def _get_peak_month_changes(history: DataFrame) -> DataFrame:
    changed = history.filter(~col("month").eqNullSafe(col("previous_month")))
    return changed.select("county", "delivered_on", "month", "previous_month")


def _diff_changelog(history: DataFrame, logged_history: DataFrame) -> DataFrame:
    """Return the records needed to update the changelog from ``logged_history`` to ``history``."""
    changes = _get_peak_month_changes(history)
    logged_changes = _get_peak_month_changes(logged_history)
    recomputed = history.join(
        logged_changes, ["county", "delivered_on"], "semi"
    ).select(*changes.columns)
    return changes.union(recomputed).subtract(logged_changes)
