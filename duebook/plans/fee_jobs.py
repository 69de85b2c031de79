"""Jobs that load late fee rules into the warehouse and apply them to payments."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.fees.charges import fees_charged
from duebook.fees.pricing import apply_fee_rules
from duebook.fees.sheet import read_sheet, validate_sheet
from duebook.plans.warehouse_jobs import draft_surrogate_dimensions, open_to_sql
from duebook.runtime import checkpointed, run_concurrently
from duebook.sources.tables import Table, store
from duebook.staging.canonical import to_master_schema
from duebook.staging.stage_tables import read_stage
from duebook.warehouse.loads import Load
from duebook.warehouse.surrogate import FACT_TABLE, KEYS

RULE_TABLE = "late_fee_rules"
QUARANTINE_TABLE = "late_fee_rules_quarantine"
REPORT_TABLE = "fees_charged"


def load_rules(
    spark: SparkSession, sheet_path: str, warehouse_folder: str
) -> DataFrame:
    """Overwrite the rule table from the sheet, and quarantine invalid rows with their reasons.

    Returns every non-empty sheet row with its status and typed rule.
    """
    validated_df = checkpointed(validate_sheet(read_sheet(spark, sheet_path)))
    tables = _build_rule_tables(validated_df).items()
    write_jobs = (
        partial(store, df, f"{warehouse_folder}/{name}") for name, df in tables
    )
    run_concurrently(spark, *write_jobs)
    return validated_df.select("sheet_row", "status", "rule.*")


def apply_late_fees(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Apply the stored rules to ``fact_premium_payments``, overwriting any existing fees.

    The new fact version references the same dimension versions and the applied rule version, and
    no longer references any earlier report.
    """
    fact_table = Table(spark, f"{warehouse_folder}/{FACT_TABLE}")
    rule_table = Table(spark, f"{warehouse_folder}/{RULE_TABLE}")
    fact_version = fact_table.current()
    rule_version = rule_table.current()
    priced_version = fact_table.draft(
        apply_fee_rules(fact_table.read(fact_version), rule_table.read(rule_version))
    )
    dim_versions = {
        name: version
        for name, version in fact_version.goes_with.items()
        if name.startswith("dim_")
    }
    fact_table.publish(
        replace(
            priced_version, goes_with=dim_versions | {RULE_TABLE: rule_version.number}
        )
    )
    return fact_table.read()


def load_priced_warehouse(
    spark: SparkSession, master_path: str, sheet_path: str, warehouse_folder: str
) -> dict[str, DataFrame]:
    """Load the surrogate-key star schema and fee rules, apply the fees and write the fee report.

    All tables are published in one atomic load and registered for SQL by name. A failed run leaves
    the previous load in place.
    """
    load = Load(spark, warehouse_folder, FACT_TABLE)
    validated_df = checkpointed(validate_sheet(read_sheet(spark, sheet_path)))
    facts_df, *_ = run_concurrently(
        spark,
        partial(
            draft_surrogate_dimensions,
            load,
            to_master_schema(read_stage(spark, master_path)),
        ),
        *(
            partial(load.write, name, df)
            for name, df in _build_rule_tables(validated_df).items()
        ),
    )
    load.write(FACT_TABLE, apply_fee_rules(facts_df, load.tables[RULE_TABLE]))
    load.write(REPORT_TABLE, fees_charged(load.tables))
    load.publish(KEYS)
    return open_to_sql(spark, warehouse_folder)


def _build_rule_tables(validated_df: DataFrame) -> dict[str, DataFrame]:
    invalid_df = validated_df.filter("status = 'invalid'")
    return {
        RULE_TABLE: validated_df.filter("status = 'loaded'").select("rule.*"),
        QUARANTINE_TABLE: invalid_df.select("sheet_row", "cells.*", "reason"),
    }
