"""Combine the chunks of many feed files into one DataFrame of string values.

Files are read twice: first to validate them and discover their columns, then to load their rows.
This is cheaper than persisting or shuffling the rows between passes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions import headers, lineage
from duebook.functions.sql import literal_list
from duebook.operators.numbering import total_before
from duebook.runtime import checkpointed, run_concurrently
from duebook.sources.landing import Pieces
from duebook.staging.files import (
    READABLE,
    explode_rows,
    inspect_chunks,
    split_records,
    tag_lineage,
)
from duebook.staging.layouts import RULE_COLUMN_NAMES, align_columns_by_name

ROW_ID = "ids_before + row_no - rows_before AS row_id"

_LOAD_ORDER = (
    *lineage.day_sort_keys(lineage.path_day("source_file")),
    "source_file",
    "piece",
)

_VALIDATED_BODY_SQL = """IF(
    size(body) <=> piece_rows,
    body,
    raise_error(concat(source_file, ' changed while it was being loaded')))"""


def inspect_feeds(chunks: Pieces) -> Pieces:
    """Read the chunks and add the validation results of ``inspect_chunks`` to their metadata."""
    return chunks.with_rows(checkpointed(inspect_chunks(chunks.read())))


def combine_feeds(inspected: Pieces) -> DataFrame:
    """Union the readable files from ``inspect_feeds`` by normalized column name."""
    return align_columns_by_name(
        tag_lineage(read_bodies(inspected)), _collect_column_names(inspected.rows)
    )


def combine_in_load_order(inspected: Pieces, cells: str = "cells") -> DataFrame:
    """Like ``combine_feeds``, but add a sequential ``row_id`` in load order.

    ``cells`` is a SQL expression that can transform each row's cells before columns are merged.
    """
    bodies, column_names = run_concurrently(
        inspected.rows.sparkSession,
        partial(bodies_in_load_order, inspected),
        partial(_collect_column_names, inspected.rows),
    )
    return align_columns_by_name(tag_lineage(bodies), column_names, [ROW_ID], cells)


def read_raw_rows(inspected: Pieces) -> DataFrame:
    """Return the rows of the readable files with their lineage, ``header`` and ``cells``."""
    return explode_rows(tag_lineage(read_bodies(inspected)))


def read_bodies(inspected: Pieces) -> DataFrame:
    """Load the readable chunks in arbitrary order, ready for ``explode_rows``."""
    return _extract_bodies(_filter_readable_chunks(inspected).read())


def bodies_in_load_order(inspected: Pieces) -> DataFrame:
    """Load the readable chunks ordered by day (unknown last) and path, with ``ROW_ID`` offsets.

    Each task reads an equal-sized contiguous range of that order and so covers few days. The rows
    can then be written partitioned by day without a shuffle, even if they are skewed to one day.
    """
    readable_chunks = _filter_readable_chunks(inspected)
    sort_keys = [expr(key) for key in _LOAD_ORDER]
    ordered_df, (total_rows,) = run_concurrently(
        readable_chunks.rows.sparkSession,
        partial(
            total_before, readable_chunks.rows, sort_keys, "piece_rows", "ids_before"
        ),
        readable_chunks.rows.selectExpr("coalesce(sum(piece_rows), 0)").first,
    )
    partition_id = f"ids_before DIV {1 + total_rows // readable_chunks.tasks}"
    return _extract_bodies(
        readable_chunks.with_rows(ordered_df).read(task=partition_id)
    )


def _filter_readable_chunks(inspected: Pieces) -> Pieces:
    readable_df = inspected.rows.filter(f"status = '{READABLE}'")
    return inspected.with_rows(
        readable_df.drop("header", "status", "data_rows", "short_rows", "error")
    )


def _extract_bodies(chunks: DataFrame) -> DataFrame:
    return split_records(chunks).selectExpr(
        "* EXCEPT (body)", f"{_VALIDATED_BODY_SQL} AS body"
    )


def _collect_column_names(inspected: DataFrame) -> list[str]:
    """Return the ``RULE_COLUMN_NAMES`` in any readable file, plus the path-derived ``region``."""
    rule_columns = f"array_intersect({headers.normalize_header_names('header')}, array({literal_list(RULE_COLUMN_NAMES)}))"
    names_df = inspected.filter(f"status = '{READABLE}' AND piece = 0").selectExpr(
        f"explode({rule_columns})"
    )
    names = {"region", *(name for (name,) in names_df.distinct().collect())}
    return [name for name in RULE_COLUMN_NAMES if name in names]
