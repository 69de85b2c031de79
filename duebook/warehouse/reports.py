"""The seven standard reports, computed from a stored star schema or directly from the master table.

Regional reports attribute a payment to the region of the customer's first record, not to the
payment's own address. They exclude customers whose first address is incomplete or has a blank
region. Records repeated in the feeds are not deduplicated.

Payments are pre-aggregated by customer or product to avoid data skew from hot keys.
"""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from duebook.functions.amounts import total
from duebook.functions.codes import is_valid_policy_type, reportable_region
from duebook.functions.dates import date_from_key, days_delay, within_months
from duebook.functions.fees import STANDARD_FEE, ProratedFee
from duebook.functions.sql import literal, aliased_columns
from duebook.functions.text import is_filled
from duebook.operators.joins import FACT_COUNT_COLUMN, salted_join, join_dimensions
from duebook.runtime import checkpointed, run_concurrently
from duebook.warehouse.star import Warehouse

# Sort keys for each report. A leading minus means descending; nulls sort lowest.
_SORT_ORDERS = {
    "customers_by_region": ("-customers", "region"),
    "policies_by_type": ("-policy_count", "policy_type"),
    "premium_by_region": ("-total_premium", "region"),
    "late_payments_by_region": ("-avg_delay_days", "region"),
    "policies_ending_soon": ("policy_end_date", "policy_id", "record_id"),
    "top_customers": ("-paid_to_date", "customer_name"),
    "punctuality_by_type": ("avg_delay_days", "policy_type"),
}

REPORT_NAMES = tuple(_SORT_ORDERS)

_IS_LATE = "days_delay > 0"
_EXPIRY_WINDOW_MONTHS = 12

# Payment aggregations computed per customer or product.
_PREMIUM_AGGS = {"premium": "sum(premium_amt)", "cover": "sum(total_policy_amt)"}
_PAID_AGGS = {"paid": "sum(premium_amt_paid_tilldate)"}
_FACT_COUNT_AGGS = {FACT_COUNT_COLUMN: "count(*)"}
_LATENESS_AGGS = {
    "late": "count(*)",
    "days": "sum(days_delay)",
    "premium_days": "sum(premium_amt * days_delay)",
}
_PUNCTUALITY_AGGS = {
    "days": "sum(days_delay)",
    "dated": "count(days_delay)",
    "punctual": "count_if(days_delay <= 0)",
    "payments": "count(*)",
}


def get_sort_order(report_name: str) -> list[Column]:
    """Return the sort order of a report."""
    return [
        desc(key[1:]) if key.startswith("-") else asc(key)
        for key in _SORT_ORDERS[report_name]
    ]


class Reports(ABC):
    """Base class for reports on a book of business. Each report returns a sorted DataFrame."""

    def __init__(self, payments: DataFrame) -> None:
        self._payments = payments

    @abstractmethod
    def _customers(self, condition: str = "true", **agg_exprs: str) -> DataFrame:
        """Aggregate payments matching ``condition`` per known customer, with name and region."""

    @abstractmethod
    def _products(self, condition: str = "true", **agg_exprs: str) -> DataFrame:
        """Aggregate payments matching ``condition`` per product, with name and type."""

    def by_name(self, as_of: datetime.date) -> dict[str, Callable[[], DataFrame]]:
        """Map each name in ``REPORT_NAMES`` to a function that builds the report."""
        builders = {name: getattr(self, name) for name in REPORT_NAMES}
        return builders | {
            "policies_ending_soon": partial(self.policies_ending_soon, as_of)
        }

    def customers_by_region(self) -> DataFrame:
        """Count customers by region."""
        return (
            self._customers()
            .filter("region IS NOT NULL")
            .groupBy("region")
            .agg(*aliased_columns(customers="count(*)"))
            .orderBy(get_sort_order("customers_by_region"))
        )

    def policies_by_type(self) -> DataFrame:
        """Count products (not holdings) for each valid policy type."""
        return (
            self._products()
            .filter(is_valid_policy_type())
            .groupBy("policy_type")
            .agg(*aliased_columns(policy_count="count(*)"))
            .orderBy(get_sort_order("policies_by_type"))
        )

    def premium_by_region(self) -> DataFrame:
        """Sum premiums and policy amounts by region, regardless of payment status."""
        return (
            self._customers(**_PREMIUM_AGGS)
            .filter("region IS NOT NULL")
            .groupBy("region")
            .agg(
                *aliased_columns(
                    total_premium=total("premium"), total_policy_amount=total("cover")
                )
            )
            .orderBy(get_sort_order("premium_by_region"))
        )

    def late_payments_by_region(self, fee: ProratedFee = STANDARD_FEE) -> DataFrame:
        """Return the average delay and estimated fees for late payments by region."""
        customers_df = self._customers(_IS_LATE, **_LATENESS_AGGS)
        region_aggs = aliased_columns(
            avg_delay_days="sum(days) / sum(late)",
            estimated_late_fees=fee.estimate("sum(premium_days)"),
        )
        return (
            customers_df.filter("region IS NOT NULL AND late > 0")
            .groupBy("region")
            .agg(*region_aggs)
            .orderBy(get_sort_order("late_payments_by_region"))
        )

    def policies_ending_soon(
        self, as_of: datetime.date | None = None, months: int = _EXPIRY_WINDOW_MONTHS
    ) -> DataFrame:
        """List records whose policy expires within ``months`` of ``as_of`` (default: today in UTC).

        ``record_id`` is the tiebreaker, so the sort can spread rows with the same product and end
        date across partitions.
        """
        as_of = as_of or datetime.datetime.now(datetime.UTC).date()
        is_expiring = _expires_within(as_of, months)
        expiring_df = self._payments.filter(is_expiring)
        facts_df = expiring_df.select(
            "record_id", "customer_id", "policy_id", "policy_end_date"
        )
        count_aggs = _FACT_COUNT_AGGS
        has_facts = f"{FACT_COUNT_COLUMN} > 0"
        customers_df = self._customers(is_expiring, **count_aggs).filter(
            f"region IS NOT NULL AND {has_facts}"
        )
        products_df = self._products(is_expiring, **count_aggs).filter(has_facts)
        checkpointed_dfs = run_concurrently(
            facts_df.sparkSession,
            partial(checkpointed, customers_df),
            partial(
                checkpointed,
                products_df.select("policy_id", "policy_name", FACT_COUNT_COLUMN),
            ),
        )
        dimensions = dict(zip(["customer_id", "policy_id"], checkpointed_dfs))
        output_columns = [
            "policy_id",
            "policy_name",
            "policy_end_date",
            "customer_name",
            "region",
        ]
        return (
            join_dimensions(facts_df, dimensions, ["record_id"], how="inner")
            .select(*output_columns, "record_id")
            .orderBy(get_sort_order("policies_ending_soon"))
        )

    def top_customers(self, limit: int = 10) -> DataFrame:
        """Rank customer names by total paid-to-date amount.

        Customers with the same name are grouped together, and the cumulative paid-to-date amount is
        summed across all records. For a ranking without these two limitations, see
        ``duebook.analytics.customers.rank_top_customers_by_region``.
        """
        return (
            self._customers(**_PAID_AGGS)
            .filter("paid IS NOT NULL")
            .groupBy("customer_name")
            .agg(*aliased_columns(paid_to_date=total("paid")))
            .orderBy(get_sort_order("top_customers"))
            .limit(limit)
        )

    def punctuality_by_type(self) -> DataFrame:
        """Return the average signed delay and on-time payment count for each valid policy type."""
        products_df = self._products(**_PUNCTUALITY_AGGS)
        policy_type_aggs = aliased_columns(
            avg_delay_days="try_divide(sum(days), sum(dated))",
            on_time_or_early="sum(punctual)",
            total_payments="sum(payments)",
        )
        return (
            products_df.filter(f"policy_id IS NOT NULL AND {is_valid_policy_type()}")
            .groupBy("policy_type")
            .agg(*policy_type_aggs)
            .orderBy(get_sort_order("punctuality_by_type"))
        )


class WarehouseReports(Reports):
    """Reports on a star schema. Facts are aggregated first, so dimension joins are one-to-one."""

    def __init__(self, warehouse: Warehouse) -> None:
        derived_columns = aliased_columns(
            customer_id="customer_key",
            policy_end_date=date_from_key("policy_end_date_id"),
        )
        super().__init__(warehouse.fact_policy_payments.select("*", *derived_columns))
        addresses_df = warehouse.dim_address.filter(is_filled("region"))
        customers_df = warehouse.dim_customer.filter("customer_key IS NOT NULL")
        self._dim_policy = warehouse.dim_policy
        self._dim_customer = salted_join(
            customers_df, addresses_df, ["address_id"], ["customer_key"]
        ).selectExpr("customer_key AS customer_id", "customer_name", "region")

    def by_name(self, as_of: datetime.date) -> dict[str, Callable[[], DataFrame]]:
        """Return report builders that share eagerly computed customer and product aggregates."""

        def preaggregate(
            dimension_df: DataFrame, join_key: str, aggs: list[Column]
        ) -> DataFrame:
            return checkpointed(
                dimension_df.join(
                    self._payments.groupBy(join_key).agg(*aggs), join_key, "left"
                )
            )

        expiry_aggs = _filtered_aggs(
            _FACT_COUNT_AGGS, _expires_within(as_of, _EXPIRY_WINDOW_MONTHS)
        )
        customer_aggs = [
            *aliased_columns(**_PREMIUM_AGGS, **_PAID_AGGS),
            *_filtered_aggs(_LATENESS_AGGS, _IS_LATE),
            *expiry_aggs,
        ]
        product_aggs = [*aliased_columns(**_PUNCTUALITY_AGGS), *expiry_aggs]
        dim_policy = self._dim_policy.select("policy_id", "policy_name", "policy_type")
        customers_df, products_df = run_concurrently(
            dim_policy.sparkSession,
            partial(preaggregate, self._dim_customer, "customer_id", customer_aggs),
            partial(preaggregate, dim_policy, "policy_id", product_aggs),
        )
        return _PreaggregatedReports(self._payments, customers_df, products_df).by_name(
            as_of
        )

    def _customers(self, condition: str = "true", **agg_exprs: str) -> DataFrame:
        return self._with_sums(self._dim_customer, "customer_id", condition, agg_exprs)

    def _products(self, condition: str = "true", **agg_exprs: str) -> DataFrame:
        return self._with_sums(self._dim_policy, "policy_id", condition, agg_exprs)

    def _with_sums(
        self, dimension_df: DataFrame, join_key: str, condition: str, agg_exprs: dict
    ) -> DataFrame:
        if not agg_exprs:
            return dimension_df
        return (
            self._payments.filter(condition)
            .groupBy(join_key)
            .agg(*aliased_columns(**agg_exprs))
            .join(dimension_df, join_key)
        )


class _PreaggregatedReports(Reports):
    """Reports on dimensions with precomputed aggregates, which are null for keys with no payments."""

    def __init__(
        self, payments: DataFrame, customers: DataFrame, products: DataFrame
    ) -> None:
        super().__init__(payments)
        self._customer_sums = customers
        self._product_sums = products

    def _customers(self, condition: str = "true", **agg_exprs: str) -> DataFrame:
        return (
            self._customer_sums.dropna(subset=FACT_COUNT_COLUMN)
            if agg_exprs
            else self._customer_sums
        )

    def _products(self, condition: str = "true", **agg_exprs: str) -> DataFrame:
        return (
            self._product_sums.dropna(subset=FACT_COUNT_COLUMN)
            if agg_exprs
            else self._product_sums
        )


class MasterReports(Reports):
    """Reports computed directly from the master table, without generating surrogate keys.

    A single aggregation computes the first attribute values and the totals for each customer or
    product, so every report except ``policies_ending_soon`` needs one scan and no joins.
    """

    def __init__(self, records: DataFrame) -> None:
        derived_columns = aliased_columns(
            region=reportable_region(),
            days_delay=days_delay(),
            policy_end_date="policy_end_dt",
        )
        super().__init__(records.select(F.expr("* EXCEPT (region)"), *derived_columns))

    def _customers(self, condition: str = "true", **agg_exprs: str) -> DataFrame:
        by_customer = self._payments.filter("customer_id IS NOT NULL").groupBy(
            "customer_id"
        )
        return by_customer.agg(
            *_first_value_aggs("customer_name", "region"),
            *_filtered_aggs(agg_exprs, condition),
        )

    def _products(self, condition: str = "true", **agg_exprs: str) -> DataFrame:
        by_product = self._payments.groupBy("policy_id")
        return by_product.agg(
            *_first_value_aggs("policy_name", "policy_type"),
            *_filtered_aggs(agg_exprs, condition),
        )


def _expires_within(as_of: datetime.date, months: int) -> str:
    return within_months("policy_end_date", literal(as_of), months)


def _filtered_aggs(agg_exprs: dict[str, str], condition: str) -> list[Column]:
    return aliased_columns(
        **{
            name: f"{expr} FILTER (WHERE {condition})"
            for name, expr in agg_exprs.items()
        }
    )


def _first_value_aggs(*columns: str) -> list[Column]:
    return aliased_columns(**{name: f"min_by({name}, record_id)" for name in columns})
