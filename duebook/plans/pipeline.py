"""Resumable end-to-end pipeline from raw CSV folders to saved reports."""

import datetime
import json
import logging
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import date_key
from duebook.functions.sql import literal
from duebook.plans import stage_jobs, warehouse_jobs
from duebook.sources import storage
from duebook.sources.landing import LandingFolder
from duebook.staging.date_notation import DateParser

log = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    as_of: datetime.date,
    file_format: str = "parquet",
    dates: DateParser | None = None,
) -> dict[str, DataFrame]:
    """Ingest, clean, standardize, fix the country, load the warehouse and save the reports.

    Writes ``staging``, ``warehouse``, ``reports`` and ``progress`` under the output folder. Stages
    that already completed on the same input are skipped, so an interrupted run resumes where it
    stopped. New raw files or options rerun every stage; a new ``as_of`` reruns only the reports.
    Intermediate outputs use ``file_format``. Pass ``dates`` to parse feeds whose dates are neither
    month-first nor ISO.
    """
    staging_folder, warehouse_folder, reports_folder = (
        f"{output_folder}/{name}" for name in ("staging", "warehouse", "reports")
    )
    stages = {
        "ingest": partial(
            stage_jobs.ingest, spark, raw_folder, staging_folder, file_format, dates
        ),
        "clean": partial(
            stage_jobs.clean, spark, staging_folder, reports_folder, None, file_format
        ),
        "standardize": partial(
            stage_jobs.standardize,
            spark,
            staging_folder,
            reports_folder,
            None,
            file_format,
        ),
        "fix_country": partial(
            stage_jobs.fix_country, spark, staging_folder, None, file_format
        ),
        "warehouse": partial(
            warehouse_jobs.load_warehouse, spark, staging_folder, warehouse_folder
        ),
    }
    run_if_needed = partial(_run_stage_if_needed, spark, f"{output_folder}/progress")

    upstream_id = (
        f"{LandingFolder(spark, raw_folder).fingerprint()} {file_format} {dates}"
    )
    for name, job in stages.items():
        upstream_id = run_if_needed(name, upstream_id, job)
    save_reports = partial(
        warehouse_jobs.save_reports, spark, warehouse_folder, reports_folder, as_of
    )
    run_if_needed("reports", f"{upstream_id} as of {as_of}", save_reports)
    return warehouse_jobs.read_reports(spark, reports_folder)


def _run_stage_if_needed(
    spark: SparkSession,
    progress_folder: str,
    stage: str,
    input_id: str,
    job: Callable[[], object],
) -> str:
    """Run a stage unless its marker shows it completed on this input; return its output id."""
    marker_path = f"{progress_folder}/{stage}.json"
    marker = _read_stage_marker(spark, marker_path)
    if marker.get("input") == input_id and marker.get("output"):
        log.info("%s: already finished", stage)
        return marker["output"]

    log.info("%s: running", stage)
    storage.write_json(spark, marker_path, {"input": input_id, "output": None})
    job()
    output_id = uuid.uuid4().hex
    storage.write_json(spark, marker_path, {"input": input_id, "output": output_id})
    return output_id


def _read_stage_marker(spark: SparkSession, path: str) -> dict:
    try:
        return storage.read_json(spark, path) if storage.exists(spark, path) else {}
    except json.JSONDecodeError:
        log.warning("%s is half written, so its stage counts as unfinished", path)
        return {}


def summarize_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union saved reports into one table of each row's position, first column and main metric."""

    def summarize_report(name: str, df: DataFrame) -> DataFrame:
        metric, dtype = next(column for column in df.dtypes if column[1] != "string")
        return df.selectExpr(
            f"{literal(name)} AS report",
            "position",
            f"{df.columns[0]} AS label",
            f"CAST({date_key(metric) if dtype == 'date' else metric} AS DOUBLE) AS value",
        )

    return reduce(
        DataFrame.union, (summarize_report(name, df) for name, df in reports.items())
    )
