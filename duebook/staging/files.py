"""Validate feed files and split them into rows.

The input is always file chunks with their content, from a landing folder or its archive. The
entire file is skipped if any chunk is invalid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.functions import csv_text, lineage
from duebook.functions.sql import literal_list, aliased_columns
from duebook.layout import LINEAGE_COLUMNS

READABLE = "readable"

_STATUS_SQL = f"""CASE
    WHEN is_gone THEN 'gone'
    WHEN header IS NULL THEN 'no_header'
    WHEN NOT is_utf8 THEN 'not_utf8'
    WHEN is_unclosed THEN 'unclosed_quote'
    WHEN widest > size(header) THEN 'overlong_row'
    ELSE '{READABLE}' END"""

_ERROR_SQL = """CASE status
    WHEN 'gone' THEN 'the file was removed before it could be read'
    WHEN 'no_header' THEN 'the file has no header row'
    WHEN 'not_utf8' THEN 'the file is not UTF-8 text'
    WHEN 'unclosed_quote' THEN 'a quoted field is still open at the end of the file'
    WHEN 'overlong_row' THEN concat('a row has ', widest, ' fields, the header ', size(header))
    END"""


def read_headers(chunks: DataFrame) -> DataFrame:
    """Return source_file, received_at and header of each file with a complete header row."""
    is_complete = f"first_row != '' AND NOT {csv_text.has_unclosed_quote('first_row')}"
    return (
        chunks.filter("piece = 0")
        .selectExpr("*", f"{csv_text.first_record('content')} AS first_row")
        .filter(is_complete)
        .selectExpr(
            "source_file",
            "received_at",
            f"{csv_text.split_fields('first_row')} AS header",
        )
    )


def split_records(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's content with its ``header``, ``body`` records and validation metrics."""
    return (
        chunks.selectExpr(
            "* EXCEPT (content)",
            f"{csv_text.records('content')} AS records",
            "content IS NULL AS is_gone",
            "is_valid_utf8(content) AS is_utf8",
        )
        .selectExpr(
            "* EXCEPT (records)",
            f"{csv_text.split_fields('get(records, 0)')} AS header",
            "slice(records, 2, size(records)) AS body",
            f"{csv_text.has_unclosed_quote('try_element_at(records, -1)')} AS is_unclosed",
        )
        .selectExpr(
            "*", f"transform(body, line -> {csv_text.field_count('line')}) AS widths"
        )
        .selectExpr(
            "* EXCEPT (widths)",
            "array_max(widths) AS widest",
            "size(filter(widths, width -> width < size(header))) AS short_rows",
        )
    )


def inspect_chunks(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's content with its ``header`` and the file-level validation result.

    ``status`` is ``readable``, ``gone``, ``no_header``, ``not_utf8``, ``unclosed_quote`` or
    ``overlong_row``. Readable files have ``data_rows`` and ``short_rows``; others have ``error``.
    ``piece_rows`` counts the chunk's data rows, and ``rows_before`` counts those in the file's
    preceding chunks. Only this metadata is shuffled, not the file content.
    """
    metadata_columns = [name for name in chunks.columns if name != "content"]
    file_window = "OVER (PARTITION BY source_file)"
    cumulative_window = "OVER (PARTITION BY source_file ORDER BY piece)"
    return (
        split_records(chunks)
        .selectExpr("* EXCEPT (body)", "size(body) AS piece_rows")
        .selectExpr(
            *metadata_columns,
            "header",
            "piece_rows",
            f"sum(piece_rows) {cumulative_window} - piece_rows AS rows_before",
            f"sum(piece_rows) {file_window} AS data_rows",
            f"sum(short_rows) {file_window} AS short_rows",
            f"bool_or(is_gone) {file_window} AS is_gone",
            f"bool_and(is_utf8) {file_window} AS is_utf8",
            f"bool_or(is_unclosed) {file_window} AS is_unclosed",
            f"max(widest) {file_window} AS widest",
        )
        .selectExpr("*", f"{_STATUS_SQL} AS status")
        .selectExpr(
            *metadata_columns,
            "header",
            "piece_rows",
            "rows_before",
            "status",
            f"IF(status = '{READABLE}', data_rows, NULL) AS data_rows",
            f"IF(status = '{READABLE}', short_rows, NULL) AS short_rows",
            f"{_ERROR_SQL} AS error",
        )
    )


def build_file_report(inspected: DataFrame) -> DataFrame:
    """Reduce ``inspect_chunks`` output to one row per file with status, row counts and error."""
    return inspected.filter("piece = 0").selectExpr(
        "source_file", "status", "data_rows", "short_rows", "error"
    )


def failed_files(report: DataFrame) -> DataFrame:
    """Return path, status and error of each unreadable file in ``build_file_report`` output."""
    return report.filter(f"status != '{READABLE}'").selectExpr(
        "source_file", "status", "error"
    )


def ingest_summary(inspected: DataFrame) -> DataFrame:
    """Summarize ``inspect_chunks`` output in one row: file and row counts, columns, failed paths.

    Columns keep their raw names and are listed in order of first appearance, by path. Each name is
    aggregated to its first position before being collected, however many layouts contain it.
    """
    exploded_names = (
        f"posexplode_outer(concat(layout, array({literal_list(LINEAGE_COLUMNS)})))"
    )
    once_per_layout = "FILTER (WHERE coalesce(place, 0) = 0)"
    sorted_columns = "sort_array(collect_list(struct(first_place, name)) FILTER (WHERE name IS NOT NULL))"
    return (
        inspected.filter("piece = 0")
        .groupBy(*aliased_columns(layout=f"IF(status = '{READABLE}', header, NULL)"))
        .agg(
            *aliased_columns(
                files="count(*)",
                data_rows="sum(data_rows)",
                first_file="min(source_file)",
                failed=f"collect_list(IF(status = '{READABLE}', NULL, source_file))",
            )
        )
        .selectExpr("* EXCEPT (layout)", f"{exploded_names} AS (place, name)")
        .groupBy("name")
        .agg(
            *aliased_columns(
                files=f"sum(files) {once_per_layout}",
                data_rows=f"sum(data_rows) {once_per_layout}",
                first_place="min(struct(first_file, place))",
                failed=f"first(failed) {once_per_layout}",
            )
        )
        .selectExpr(
            "coalesce(sum(files), 0) AS total_raw_files_scanned",
            "coalesce(sum(data_rows), 0) AS total_rows",
            f"{sorted_columns}.name AS columns",
            "sort_array(flatten(collect_list(failed))) AS failed_files",
        )
    )


def tag_lineage(
    rows: DataFrame, region_pattern: str = lineage.REGION_PATTERN
) -> DataFrame:
    """Add ``feed_region``, ``detected_day`` and ``batch_date``, parsed from ``source_file``."""
    return rows.selectExpr(
        "*",
        f"{lineage.path_region('source_file', region_pattern)} AS feed_region",
        f"{lineage.path_day('source_file')} AS detected_day",
        f"{lineage.path_batch_date('source_file')} AS batch_date",
    )


def extract_readable_bodies(
    whole_files: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Prepare single-chunk files for ``explode_rows`` in one pass, without a shuffle.

    Invalid files get a null body. A filter would have the same effect, but predicate pushdown would
    move it below the split, so Spark would parse every file several times.
    """
    return (
        split_records(whole_files)
        .selectExpr(
            "source_file",
            "received_at",
            "header",
            f"IF({_STATUS_SQL} = '{READABLE}', body, NULL) AS body",
            "0L AS rows_before",
            *keep,
        )
        .transform(tag_lineage)
    )


def explode_rows(bodies: DataFrame) -> DataFrame:
    """Return one row per body record, with its ``row_no`` in the file and its ``cells``.

    Cells align with the header: missing-value markers become null and short rows are null-padded.
    """
    lines = "posexplode(coalesce(body, array()))"
    fields = f"transform({csv_text.split_fields('line')}, field -> {csv_text.nullify_missing_marker('field')})"
    padded = "slice(concat(fields, array_repeat(string(NULL), size(header))), 1, size(header))"
    cells = f"IF(size(fields) = size(header), fields, {padded})"
    return (
        bodies.selectExpr("* EXCEPT (body)", f"{lines} AS (line_no, line)")
        .selectExpr(
            "* EXCEPT (line_no, line)",
            "rows_before + line_no + 1 AS row_no",
            f"{fields} AS fields",
        )
        .selectExpr("* EXCEPT (fields)", f"{cells} AS cells")
    )
