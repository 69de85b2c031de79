"""Test the scalar functions against known inputs and expected outputs."""

import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from duebook.functions import amounts, codes, dates, headers, lineage, text
from duebook.functions.sql import literal
from tests.support.rows import collect_dicts


def apply_rule(spark, rule, values):
    """Evaluate a rule's SQL expression and return a mapping of input strings to results."""
    input_df = spark.createDataFrame(
        pa.table({"value": pa.array(list(values), pa.string())})
    )
    results = collect_dicts(input_df.selectExpr("value", f"{rule('value')} AS result"))
    return {row["value"]: row["result"] for row in results}


MARCH_7 = datetime.date(2001, 3, 7)

EXPECTED_OUTPUTS = {
    text.present: {
        "\N{NO-BREAK SPACE}\ta  b \n": "a  b",
        " nan": None,
        "NONE": "NONE",
        "": None,
        None: None,
    },
    text.usable: {" a ": "a", " NONE": None, "NaN": None},
    text.title_cased: {
        "d'arcy u.k mary-jo 3rd McCoy": "D'Arcy U.K Mary-Jo 3Rd Mccoy",
        "  two  SPACES\tand_tab": "  Two  Spaces\tAnd_Tab",
        "éLAN иван": "Élan Иван",
    },
    dates.parsed_date: {
        "3/7/2001": MARCH_7,
        "03/07/2001": MARCH_7,
        "2001-03-07": MARCH_7,
        "2001-3-7": None,
        "2/30/2001": None,
        "3/7/01": None,
        "1/1/0000": None,
        "3/7/2001\n": None,
    },
    amounts.parsed_amount: {
        " $1,200.50 ": Decimal("1200.50"),
        "1e3": 1000,
        "-0.005": Decimal("-0.01"),
        "(5)": None,
        "0e999": 0,
        "1e-999999999": 0,
        "1e999999999": None,
        "1e99999999999": None,
        "NaN": None,
    },
    lineage.path_region: {
        "raw/Insurance_details_US_East_day_2/a.csv": "East",
        "Insurance_details_US_East_day/misc feeds/a.csv": "misc feeds",
        "a.csv": "",
    },
    lineage.path_day: {
        "day3/x_DAY-07.csv": "7",
        "day 00/x.csv": "0",
        "x_day/1.csv": "unknown",
        "day_2024_01_05.csv": "2024",
    },
    lineage.path_batch_date: {
        "a/day_2024_13-45.csv": "2024-13-45",
        "2024-01-05/x.csv": None,
    },
    codes.term_months: {" Half Yearly ": 6, "MONTHLY": 1, "One Off": None},
}


@pytest.mark.parametrize("rule", EXPECTED_OUTPUTS, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_outputs(spark, rule):
    assert apply_rule(spark, rule, EXPECTED_OUTPUTS[rule]) == EXPECTED_OUTPUTS[rule]


def test_parses_dates_with_custom_formats(spark):
    expected = {"07.03.2001": MARCH_7, "07x03x2001": None, "3/7/2001": None}

    actual = apply_rule(
        spark, lambda value: dates.parsed_date(value, ["dd.MM.yyyy"]), expected
    )

    assert actual == expected


def test_rejects_date_format_with_unsupported_fields():
    with pytest.raises(ValueError, match="may only hold"):
        dates.parsed_date("value", ["EEE d MMM yy"])


def test_utc_date_ignores_the_session_time_zone(spark):
    expected = {
        "2024-12-31T23:59:59.999999Z": datetime.date(2024, 12, 31),
        "1969-12-31T23:59:59.999999Z": datetime.date(1969, 12, 31),
    }

    assert (
        apply_rule(spark, lambda value: dates.utc_date(f"timestamp({value})"), expected)
        == expected
    )


def test_relabels_only_selected_country_variants(spark):
    unchanged = {country: country for country in ("United Kingdom", "Canada", None)}
    expected = {"u. s. a.": "Home", **unchanged}

    actual = apply_rule(
        spark, lambda value: codes.relabel_country(value, "Home", ["known"]), expected
    )

    assert actual == expected


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "\\u0041 \\n", "line\nbreak"]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_column_names_are_normalized():
    names = [" Policy-Id ", "Amt ($)", "State  or\tProvince", "?"]

    normalized = [headers.normalize_column_name(name) for name in names]

    assert normalized == ["policyid", "amt_", "state_or_province", ""]


def test_column_suffixes_avoid_name_collisions():
    assert headers.disambiguate_column_names(["a", "a", "a_1", "a", "a_1"]) == [
        "a",
        "a_2",
        "a_1",
        "a_3",
        "a_1_1",
    ]
