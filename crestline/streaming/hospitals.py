"""Streaming job that processes hospital files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crestline.concurrency import meanwhile
from crestline.functions.numbers import null_to_zero
from crestline.operators.rejects import reduce_and_split_rejects
from crestline.plans.hospitals import corrected_loads, icu_peaks
from crestline.sinks.keyed_table import KeyedTable
from crestline.sinks.output import OutputLayout
from crestline.sources import feeds
from crestline.sources.lines import assign_line_ids, stream_delivered_lines
from crestline.sources.location import Source
from crestline.streaming.runner import StreamJob, replay_table

TRIGGER_SECONDS = 60

_LOADS_SCHEMA = "day date, region string, icu int, hospitalized int, line_id bigint"
_PEAKS_SCHEMA = "day date, region string, ratio float, regions bigint"


def start_running_icu_peaks(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    seconds: int = TRIGGER_SECONDS,
    once: bool = False,
) -> StreamJob:
    """Maintain a table of the region with the highest ICU ratio per day, applying corrections.

    A correction can lower the top region's ratio, so storing only the peak is not enough. The job
    stores every region's latest report and re-ranks only the days affected by each trigger.
    """
    lines = stream_delivered_lines(spark, source)
    job = StreamJob(spark, "running-icu-peaks", output, seconds, once)
    peaks = peak_table(spark, output)
    loads = KeyedTable(
        spark,
        job.folders.state("loads"),
        _LOADS_SCHEMA,
        ["day", "region"],
        merge=corrected_loads,
    )

    def process_trigger(new_lines: DataFrame, commit: int) -> None:
        max_line_id = (
            loads.read(before=commit).agg(null_to_zero(F.max("line_id"))).scalar()
        )
        reports = feeds.HOSPITAL_LOADS.mark(
            assign_line_ids(new_lines, after_id=max_line_id)
        )
        updates, rejects = reduce_and_split_rejects(reports, corrected_loads)
        affected_loads = corrected_loads(
            loads.lookup(updates.select("day"), before=commit).unionByName(updates)
        )
        with job.setting_aside(rejects, commit), meanwhile(
            loads.upsert, updates, commit
        ):
            peaks.upsert(
                icu_peaks(affected_loads, also=[count("*").alias("regions")]), commit
            )

    return job.on_trigger(lines, process_trigger)


def peak_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`start_running_icu_peaks`."""
    return KeyedTable(spark, OutputLayout(output).result, _PEAKS_SCHEMA, ["day"])


def running_icu_peak_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the highest ICU ratio per day, after all corrections so far."""
    output = replay_table(start_running_icu_peaks, spark, data_dir, "hospital_lines")
    return peak_table(spark, output).read()
