"""The generic operators must return exact results and handle skewed keys."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pytest

from duebook.operators import joins
from duebook.operators.medians import compute_lower_medians
from duebook.operators.numbering import add_row_numbers
from duebook.operators.picks import first_per_key, last_per_key
from tests.support.rows import records, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows where one third have key 0 and one sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(9000, numPartitions=4).selectExpr("id", key_expr)


def test_first_and_last_per_key_preserve_rows_with_nulls(spark):
    input_df = records(
        spark, {"city": None, "feed_day": 5}, {"feed_day": None}, {"customer_id": None}
    )

    first_df = first_per_key(input_df, ["customer_id"], ["record_id"])
    last_df = last_per_key(
        input_df, ["customer_id"], ["feed_day", "record_id"], ["record_id"]
    )

    assert collect_sorted_tuples(first_df, "customer_id", "city") == [
        (None, "City"),
        ("1", None),
    ]
    assert collect_sorted_tuples(last_df) == [(None, 3), ("1", 1)]


def test_add_row_numbers_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(add_row_numbers(spark.range(0), ["id"], "number")) == []
    )


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="bigint"):
        joins.salted_join(
            skewed, spark.range(9).selectExpr("int(id) AS key"), ["key"], ["id"]
        )


def test_fits_broadcast_checks_measured_size_against_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)

    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(1).selectExpr("repeat('x', 1000)"))


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(4)
    groups = defaultdict(
        list, single=[Decimal("0.01")], pair=[Decimal(1), Decimal(10**15)]
    )
    for _ in range(1000):
        groups["close"].append(Decimal(rng.randrange(1_000_000, 1_000_500)) / 100)
        groups[f"wide{rng.randrange(9)}"].append(Decimal(rng.randrange(1, 30) ** 5))
    arrow_table = pa.Table.from_pylist(
        [{"key": key, "x": x} for key in groups for x in groups[key]]
    )

    medians_df = compute_lower_medians(spark.createDataFrame(arrow_table), "key", "x")

    assert collect_sorted_tuples(medians_df) == [
        (key, len(groups[key]), statistics.median_low(groups[key]))
        for key in sorted(groups)
    ]
