"""Read and write staging tables, including inputs staged by external tools."""

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import MissingInputError
from duebook.functions.headers import build_staging_column_names
from duebook.functions.sql import quoted
from duebook.sources import storage
from duebook.sources.inputs import repartition_if_small
from duebook.sources.landing import list_chunks
from duebook.sources.tables import Table
from duebook.staging.days import DAY_COLUMN
from duebook.staging.files import explode_rows
from duebook.staging.ingest import ROW_ID, bodies_in_load_order, inspect_feeds
from duebook.staging.layouts import RULE_COLUMN_NAMES

# Suffixed names that staged CSV files use for duplicates of columns referenced by the rules.
_KNOWN_DUPLICATE_COLUMNS = frozenset(f"{name}_1" for name in RULE_COLUMN_NAMES)


def write_stage(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite a staging table and read it back. Partition by the day column if present."""
    table = Table(
        df.sparkSession,
        path,
        DAY_COLUMN if DAY_COLUMN in df.columns else None,
        file_format,
    )
    table.replace(df)
    return table.read()


def read_stage(spark: SparkSession, *paths: str, spread_out: bool = False) -> DataFrame:
    """Read the first existing path in ``paths``, or raise ``MissingInputError`` if none exists.

    Each path refers to a ``Table`` or to Parquet or CSV data; the ``.parquet`` or ``.csv``
    extension is optional. ``spread_out`` repartitions a small Parquet input across all cores.
    """
    for path in paths:
        if not path.endswith((".parquet", ".csv")) and Table(spark, path).exists():
            return Table(spark, path).read()
        if storage.exists(
            spark, parquet_path := f"{path.removesuffix('.parquet')}.parquet"
        ):
            df = spark.read.parquet(parquet_path)
            return repartition_if_small(df, parquet_path) if spread_out else df
        if storage.exists(spark, csv_path := f"{path.removesuffix('.csv')}.csv"):
            return read_text_table(spark, csv_path)
    raise MissingInputError(
        f"no staged input at {' or '.join(paths)}; run the stage before"
    )


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header as string columns with normalized names.

    Large files are read in chunks. Duplicate column names get the suffixes ``_1``, ``_2``, etc.
    Unless the data has its own row IDs, ``row_id`` is generated in file and line order.
    """
    feeds = inspect_feeds(list_chunks(spark, path))
    layouts = feeds.rows.select("header", "error").distinct().take(2)
    if len(layouts) != 1 or layouts[0]["error"]:
        errors = [row["error"] for row in layouts if row["error"]] or [
            "it needs one header"
        ]
        raise MissingInputError(f"{path} is no table: {errors[0]}")
    column_names = build_staging_column_names(
        layouts[0]["header"], _KNOWN_DUPLICATE_COLUMNS
    )

    column_exprs = {name: f"cells[{index}]" for index, name in enumerate(column_names)}
    id_columns = {"row_id", "row_no", "record_id"}.intersection(column_names)
    column_exprs |= {name: f"bigint({column_exprs[name]})" for name in id_columns}
    select_exprs = [f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items()]
    if id_columns <= {"row_no"}:
        select_exprs.append(ROW_ID)
    return explode_rows(bodies_in_load_order(feeds)).selectExpr(*select_exprs)
