"""Fee queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from duebook.fees import pricing
from duebook.sources.inputs import late_fee_rules, policy_records


def late_fee_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's fee (0.5% of the premium per full month late) and amount payable."""
    return pricing.compute_monthly_fees(policy_records(spark, data_dir))


def fee_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fee rules apply, which are never selected, and the unmatched late payment count."""
    return pricing.summarize_rule_usage(
        policy_records(spark, data_dir), late_fee_rules(spark, data_dir)
    )


def compare_fee_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fees charged by the prorated, monthly and rule-based methods."""
    return pricing.compare_methods(
        policy_records(spark, data_dir), late_fee_rules(spark, data_dir)
    )
