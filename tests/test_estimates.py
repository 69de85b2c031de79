"""Test that estimates and samples stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict

from duebook.analytics import queries, sketches
from duebook.quality.queries import audit_sample
from duebook.quality.record_checks import sample_late_payments
from duebook.sources.inputs import policy_records
from tests.support.rows import collect_dicts, read_rows, collect_sorted_tuples


def late_payments(data_dir):
    payments = [
        row | {"delay": (row["actual_premium_paid_dt"] - row["next_premium_dt"]).days}
        for row in read_rows(data_dir, "policy_records")
        if row["actual_premium_paid_dt"] and row["next_premium_dt"]
    ]
    return [row for row in payments if row["delay"] > 0]


def test_customer_counts_are_within_error_bounds(spark, data_dir):
    customers_by_scope = defaultdict(set)
    for row in read_rows(data_dir, "policy_records"):
        region = row["feed_region"]
        month = row["received_at"].date().replace(day=1)
        scopes = [
            ("region_month", region, month),
            ("region", region, None),
            ("month", None, month),
            ("all", None, None),
        ]
        for scope in scopes if row["customer_id"] is not None else []:
            customers_by_scope[scope].add(row["customer_id"])

    estimates = collect_sorted_tuples(queries.approx_customer_counts(spark, data_dir))

    assert len(estimates) == len(customers_by_scope)
    for *scope, estimate in estimates:
        exact_count = len(customers_by_scope[tuple(scope)])
        assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_customer_sketches_stay_accurate_and_small_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS customer_id",
        "string(id % 3) AS feed_region",
        "timestamp_seconds(0) AS received_at",
    )
    sketches_df = sketches.customer_sketches(df)

    overall = (
        sketches.estimate_distinct_customers(sketches_df)
        .filter("scope = 'all'")
        .first()
    )

    assert abs(overall["customers"] - 400_000) < 0.03 * 400_000
    assert max(collect_sorted_tuples(sketches_df, "length(sketch)"))[0] < 17_000


def test_delay_quantiles_are_within_error_bounds(spark, data_dir):
    delays = defaultdict(list)
    for row in late_payments(data_dir):
        delays[row["policy_id"]].append(row["delay"])

    estimates = collect_sorted_tuples(queries.approx_delay_quantiles(spark, data_dir))

    assert len(estimates) == len(set(delays) - {None})
    for policy_id, count, *quantiles in estimates:
        assert count == len(delays[policy_id])
        for probability, days in zip((0.5, 0.9, 0.99), quantiles):
            assert days in delays[policy_id]
            assert (
                sum(delay < days for delay in delays[policy_id])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(delay <= days for delay in delays[policy_id])
                >= (probability - 0.005) * count - 1
            )


def test_frequent_key_counts_are_within_error_bounds(spark, data_dir):
    master_rows = read_rows(data_dir, "policy_records")

    estimates = collect_dicts(queries.approx_frequent_keys(spark, data_dir))

    for column in sketches.FREQUENT_KEY_COLUMNS:
        counts = Counter(row[column] for row in master_rows if row[column] is not None)
        estimates_by_key = {
            row["key_value"]: row for row in estimates if row["column_name"] == column
        }
        assert {key for key in counts if counts[key] >= 0.01 * counts.total()} <= set(
            estimates_by_key
        )
        for key, row in estimates_by_key.items():
            assert row["total_rows"] == counts.total()
            assert counts[key] >= 0.005 * counts.total()
            assert abs(row["estimated_rows"] - counts[key]) <= 0.002 * counts.total()


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' ELSE string(id) END"
    df = spark.range(300_000).selectExpr(
        *(f"{key_expr} AS {name}" for name in sketches.FREQUENT_KEY_COLUMNS)
    )

    actual = collect_sorted_tuples(
        sketches.estimate_frequent_keys(df),
        "key_value",
        "abs(estimated_rows - 3000) <= 600",
    )

    assert actual == [("often", True)] * 3


def test_audit_sample_is_unbiased_with_up_to_fifty_rows_per_stratum(spark, data_dir):
    strata = defaultdict(dict)
    for row in late_payments(data_dir):
        strata[row["feed_region"], row["next_premium_dt"].year][row["record_id"]] = row

    sample = collect_sorted_tuples(audit_sample(spark, data_dir))

    assert len(set(sample)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(50, len(strata[key])) for key in strata
    }
    in_lower_half = []
    for record_id, region, year, *values in sample:
        stratum = strata[region, year]
        source_row = stratum[record_id]
        assert values == [source_row["delay"], source_row["premium_amt"], len(stratum)]
        if len(stratum) > 50:
            in_lower_half.append(sorted(stratum).index(record_id) < len(stratum) / 2)
    assert abs(sum(in_lower_half) / len(in_lower_half) - 0.5) <= 2 / math.sqrt(
        len(in_lower_half)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    master_df = policy_records(spark, sample_dir)
    sample = collect_sorted_tuples(sample_late_payments(master_df))

    assert (
        collect_sorted_tuples(sample_late_payments(master_df.repartition(5))) == sample
    )
    assert collect_sorted_tuples(sample_late_payments(master_df, seed=7)) != sample
