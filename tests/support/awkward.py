"""Generate a small dataset in which nearly every row is an edge case.

All names, amounts and files are synthetic, and the text is intentionally malformed.
Values are sampled from short lists so that ties, duplicates and boundary values are frequent.
"""

import datetime
import random

import pyarrow.parquet as pq

from duebook.layout import (
    ADDRESS_COLUMNS,
    CANONICAL_COLUMNS,
    CANONICAL_TYPES,
    FEE_RULE_TYPES,
    RECORD_TYPES,
)
from tests.support.rows import arrow_table

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{BYTE ORDER MARK}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
HIGH = "\N{FULLWIDTH LATIN CAPITAL LETTER Z}"
ASTRAL = "\N{GRINNING FACE}"

NULL_LIKE_VALUES = [
    None,
    "",
    " ",
    "\t",
    NBSP,
    "nan",
    "None",
    " nan ",
    "NONE",
    "NaN",
    "NA",
]
RAW_DATES = [
    "3/7/2024",
    "03/07/2024",
    "2024-03-07",
    f" 12/31/1999{NBSP}",
    "2/29/2024",
    "1/1/0001",
    "10/10/1582",
    "12/31/9999",
    "2/30/2024",
    "2/29/2023",
    "13/1/2024",
    "1/0/1900",
    "2024-3-7",
    "3/7/24",
    "003/7/2024",
    "3/7/+2024",
    "2024-03-07 10:00",
    "07.03.24",
    "45358",
    "TBD",
    "2024",
]
RAW_AMOUNTS = [
    "1200",
    "1,200.50",
    "$ 1200",
    f"{WIDE_SPACE}$1,200.00",
    "12.345",
    "-12.345",
    "0.005",
    "-0.004",
    "1.20E+03",
    "1e-3",
    "+.5",
    "5.",
    "0e99",
    "9999999999999999.99",
    "9999999999999999.995",
    "1e16",
    "(120)",
    "USD 120",
    "-",
    "1 200",
    "1e",
    "Infinity",
    "1_000",
    "12d",
    "\N{ARABIC-INDIC DIGIT ONE}",
]
RAW_TEXTS = [
    "east",
    " EAST ",
    f"{NBSP}West\t",
    "mary-jo o'NEIL",
    "two  spaces",
    "3rd st.paul",
    "m",
    "FEMALE",
    "U.S.A.",
    "United Kingdom",
    "\N{LATIN SMALL LETTER E WITH ACUTE}lan",
    "007",
    ASTRAL,
    "a,b",
    'say "hi"',
    '"',
    "line\nbreak",
    "line\r\nbreak",
    "lone\rreturn",
    "back\\slash\\",
    "#1",
    "a||b",
]

_HEADERS = [
    [
        "Customer ID",
        "Customer Name",
        "Policy_Id",
        "Policy_Type",
        "Premium_Amt",
        "Policy_End_Dt",
        "Next_Premium_Dt",
        "Actual_Premium_Paid_Dt",
        "Region",
        "State or Province",
        "City",
        "Postal Code",
        "Premium_Amt_Paid_TillDate",
    ],
    [
        " Policy-Id ",
        "Cust ID",
        "ID",
        "Premium  Amount",
        "Date of Birth",
        "DOB",
        "State",
        "City",
        "ZIP",
        "Policy Type Desc",
        "Policy End",
        "Sex",
    ],
    [
        "Customer First Name",
        "Customer Last Name",
        "Customer Last name",
        "Region",
        "REGION ",
        "region_1",
        "Postal Code",
        "Postal_Code",
        "Amt ($)",
        "",
        "?",
        'a "b", c',
        "Policy ID",
        "Policy ID 1",
    ],
    [
        "Customer ID",
        "Row ID",
        "Batch Date",
        "source_file",
        "Load",
        "Header",
        "Payment Date",
        "NA",
    ],
    ["Customer"],
]
_FOLDERS = [
    "raw/Insurance_details_US_East_day",
    "raw/insurance_details_us_west_day_3",
    "raw/misc feeds",
    "day 12/Insurance_details_US_South_day",
    "raw/_uploads",
    "raw/a=b/[x]%41",
]
_FILE_NAMES = [
    "{}_day1.csv",
    "{}_DAY-007.csv",
    "{} Day 0+x.csv",
    "{}_day10_2024_13_45.csv",
    "{}.csv",
    ".{}.csv",
    "{}_day2 10:30.csv",
    "{}_day99999999999999999999.csv",
    "{}_day2.CSV",
    "{}_day2.csv.bak",
]
_SMALL_FILES = [
    "ID,Next Premium,Actual Premium Date,State,City,ZIP\n5,1/1/2024,2/1/2024,State,City,01234",
    "",
    BOM,
    f"{BOM}\r\n\n",
    "a,b",
    "a,b\r\n",
    '"a,b\n1,2\n',
    'a,b\n1,"2\n',
    "a,b\n1,2,\n",
    'a,b\n1,2,3\n4,"5""',
    'a,b\n1"x,2"\n"3"4"5,6\n',
    '\n\na\n \n""\n\r',
    "a,b\na,b\n,\n",
]

_FEED_COLUMNS = [
    *CANONICAL_COLUMNS,
    "cust_id",
    "customer_title",
    "customer_first_name",
    "customer_middle_name",
    "customer_last_name",
    "customer_last_name_1",
    "maritial_status",
    "sex",
    "date_of_birth",
    "premium_amount",
    "state",
    "zip",
]

TABLE_TYPES = {
    "feed_files": {
        "source_file": "string",
        "received_at": "timestamp",
        "content": "string",
    },
    "combined_feed": {
        "row_id": "bigint",
        **dict.fromkeys(
            ["source_file", "region_1", "detected_day", "batch_date"], "string"
        ),
        **dict.fromkeys(_FEED_COLUMNS, "string"),
    },
    "policy_records": RECORD_TYPES,
    "incoming_records": RECORD_TYPES,
    "late_fee_rules": FEE_RULE_TYPES,
    "fee_rule_sheet": {
        "sheet_row": "bigint",
        **dict.fromkeys(FEE_RULE_TYPES, "string"),
    },
}


def write_tables(data_dir, tables):
    """Write every table as Parquet; tables missing from ``tables`` are written empty."""
    for name, column_types in TABLE_TYPES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), column_types),
            f"{data_dir}/{name}.parquet",
        )


def write_edge_case_tables(data_dir, seed=1):
    """Generate the edge-case tables and write them to ``data_dir``."""
    rng = random.Random(seed)
    master = _random_records(rng, 900, earlier=[])
    incoming = _random_records(rng, 300, earlier=master)
    tables = {
        "feed_files": _random_feed_files(rng),
        "combined_feed": _random_combined_feed(rng),
        "policy_records": master,
        "incoming_records": incoming + rng.choices(incoming, k=40) + incoming[:1] * 100,
        "late_fee_rules": _random_fee_rules(rng),
        "fee_rule_sheet": _random_fee_sheet(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    write_tables(data_dir, tables)


def _random_timestamp(rng):
    midnight = datetime.datetime(2024, 12, 1, tzinfo=datetime.UTC)
    days = rng.choice([0, 1, 14, 15, 30, 31, 60])
    micros = rng.choice([-1, 0, 1])
    return midnight + datetime.timedelta(days=days, microseconds=micros)


def _random_record_content(rng, new_customer_ids):
    due_date = datetime.date.fromisoformat(
        rng.choice(
            [
                "2023-08-31",
                "2024-01-31",
                "2024-02-29",
                "2024-06-04",
                "2024-07-01",
                "2024-10-31",
                "2024-11-01",
                "2024-12-01",
                "2024-12-31",
                "2025-03-31",
            ]
        )
    )
    paid_date = due_date + datetime.timedelta(
        days=rng.choice([-40, 0, 1, 1, 29, 30, 31, 61, 4000])
    )
    choices = {
        "customer_id": ["7"] * 12
        + ["", " ", "07", HIGH, ASTRAL, *map(str, range(10, 28)), *new_customer_ids],
        "customer_name": [
            "Ann Lee",
            f"MRS.{NBSP}ann  LEE ",
            "Dr Bo Ray",
            "Bo",
            "",
            HIGH,
            ASTRAL,
            *(f"Cy Number{number}" for number in range(60)),
        ],
        "customer_segment": ["Household", "household", ""],
        "marital_status": ["Single", " SINGLE ", "Married", "", " "],
        "gender": ["M", " f ", "FEMALE", "X"],
        "dob": ["1900-01-01", "1984-01-11", "1984-01-10", "2099-01-01", "0001-01-01"],
        "effective_start_dt": ["2021-01-01", "1582-10-10"],
        "effective_end_dt": [None, "2025-04-30"],
        "policy_type_id": ["1", "2"],
        "policy_type": ["Life", "Life", "life", "Care", "1/0/1900", "", "  "],
        "policy_type_desc": ["Plain", ASTRAL * 40],
        "policy_id": ["P"] * 4 + ["p", "", "Q", "R", "S", HIGH, ASTRAL],
        "policy_name": ["One", "Two"],
        "premium_amt": ["100"] * 8
        + ["0", "-6", "6", "1", "4.99", "5", "2000", "2000.01", "1e12"],
        "policy_term": [
            "Monthly",
            " quarterly ",
            "HALF YEARLY",
            "Semiannual",
            "Annual",
            "One Off",
        ],
        "policy_start_dt": ["2024-01-01", "2024-01-31", "2024-07-01"],
        "policy_end_dt": [
            "2024-01-31",
            "2024-12-31",
            "2025-01-01",
            "2025-12-31",
            "2026-01-01",
            "9999-12-31",
        ],
        "next_premium_dt": [due_date],
        "actual_premium_paid_dt": [None, paid_date, paid_date],
        "country": ["USA", ""],
        "region": ["East", "East", "West", "east", "East ", "\t", "", " "],
        "state_or_province": ["State"],
        "city": ["City", ""],
        "postal_code": ["01234", "1234"],
        "total_policy_amt": ["100", "50000", "9999999999999999.99"],
        "premium_amt_paid_tilldate": ["0", "100", "-100"],
    }
    content = {
        name: None if rng.random() < 0.05 else rng.choice(pool)
        for name, pool in choices.items()
    }
    # The other postal codes appear in every region; this one is unique to a single location.
    if content["postal_code"] == "1234" and content["region"] in ("West", " ", None):
        content["postal_code"] = "55555"
    return content


def _random_records(rng, count, earlier):
    new_customer_ids, file_numbers = (
        (["90", "91", "92"], range(20, 40)) if earlier else ([], range(30))
    )
    rows = []
    for record_id in sorted(rng.sample(range(-1000, 9000), count)):
        content = _random_record_content(rng, new_customer_ids)
        if (rows or earlier) and rng.random() < 0.25:
            source_row = rng.choice(rows + earlier)
            content = {name: source_row[name] for name in CANONICAL_COLUMNS}
            if rng.random() < 0.3:
                content[rng.choice(ADDRESS_COLUMNS)] = rng.choice([None, ""])
        ingestion_metadata = {
            "record_id": record_id * 10**14,
            "source_file": f"file{rng.choice(file_numbers)}.csv",
            "feed_region": rng.choice(["East", "East", "East", "east", "West", ""]),
            "feed_day": rng.choice([None, -1, 0, 1, 2, 10, rng.randrange(40)]),
            "batch_date": rng.choice(
                [None, "2024-07-01", "2024-11-30", "2024-12-01", "2025-01-05"]
            ),
            "received_at": _random_timestamp(rng),
        }
        rows.append(ingestion_metadata | content)
    return rows


def _random_raw_value(rng, column):
    name = column.lower()
    if rng.random() < 0.3:
        return rng.choice(NULL_LIKE_VALUES)
    if "amt" in name or "amount" in name:
        return rng.choice(RAW_AMOUNTS)
    if CANONICAL_TYPES.get(name) == "date" or "date" in name or "end" in name:
        return rng.choice(RAW_DATES + ["6/1/2025", "4/9/2024"] * 8)
    return rng.choice(RAW_TEXTS)


def _random_equivalent_value(rng, value):
    if value is None or rng.random() < 0.9:
        return value
    equivalent = rng.choice(NULL_LIKE_VALUES) if value in NULL_LIKE_VALUES else value
    return rng.choice([value.upper(), f" {value}", equivalent])


def _random_combined_feed(rng):
    rows = []
    for row_id in rng.sample(range(5000), 500):
        row = {
            "source_file": f"file{rng.randrange(5)}.csv",
            "region_1": rng.choice(["East", "misc feeds", " none "]),
            "detected_day": rng.choice(["0", "7", "07", "unknown", "a/b=c", "", "nan"]),
            "batch_date": rng.choice([None, "2024-13-45", "nan"]),
            **{name: _random_raw_value(rng, name) for name in _FEED_COLUMNS},
        }
        if rows and rng.random() < 0.4:
            row = dict(rng.choice(rows))
            row |= {
                name: _random_equivalent_value(rng, row[name])
                for name in rng.sample(_FEED_COLUMNS, 10)
            }
        rows.append(row | {"row_id": row_id})
    return rows


def _format_csv_line(rng, values):
    def format_field(value):
        needs_quotes = any(char in value for char in ',\n"') or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(value or "") for value in values) + rng.choice(
        ["\n", "\r\n", "\r\n\n"]
    )


def random_feed_text(rng, row_count):
    """Return parseable CSV text with a random header, duplicates and rows with missing fields."""
    header = rng.choice(_HEADERS[:2] + _HEADERS)
    rows = []
    for _ in range(row_count):
        row = [_random_raw_value(rng, name) for name in header][
            : rng.choice([2, 99, 99, 99, 99, 99])
        ]
        if rows and rng.random() < 0.3:
            row = [_random_equivalent_value(rng, value) for value in rng.choice(rows)]
        rows.append(row)
    text = rng.choice(["", BOM, "\n"]) + "".join(
        _format_csv_line(rng, row) for row in [header, *rows]
    )
    return rng.choice([text, text.rstrip("\r\n")])


def _random_feed_files(rng):
    contents = _SMALL_FILES + [
        random_feed_text(rng, rng.randrange(40)) for _ in range(40)
    ]
    name_templates = _FILE_NAMES[:1] * len(_SMALL_FILES) + _FILE_NAMES * 4
    return [
        {
            "source_file": f"{rng.choice(_FOLDERS)}/{template.format(f'office{number}')}",
            "received_at": _random_timestamp(rng),
            "content": content,
        }
        for number, (template, content) in enumerate(zip(name_templates, contents))
    ]


def _random_fee_rules(rng):
    choices = {
        "region": [None, "East", "West", "east", "North", ""],
        "due_month": [None, 1, 2, 7, 12, 13],
        "min_days": [None, -5, 1, 30, 31],
        "max_days": [None, 1, 29, 30, 61],
        "flat_fee": [None, "0", "12.50"],
        "pct_fee": [None, "0.0025", "0.005", "1"],
        "priority": [None, -1, 10, 10],
    }
    return [
        {
            "rule_id": rule_id,
            **{name: rng.choice(pool) for name, pool in choices.items()},
        }
        for rule_id in range(-3, 27)
    ]


def _random_fee_sheet(rng):
    typical_values = {
        "rule_id": ["1", "01", f"{NBSP}2 ", *map(str, range(3, 40))],
        "region": [None, " ", "EAST", "north-west", "nan"],
        "due_month": [None, "1", "12"],
        "min_days": [None, "0", "30"],
        "max_days": [None, "30", "2147483647"],
        "flat_fee": [None, "$1,250.00", "0", "2.505"],
        "pct_fee": [None, "1.50%", "0.0150", "100%", "0.005%", "1.00004"],
        "priority": [None, "10"],
    }
    bad_values = [
        "",
        "0",
        "13",
        "-1",
        "+1",
        "1.0",
        "ten",
        "1e1",
        "$ 5",
        "5.",
        ".5",
        "5 %",
        "101%",
        "$",
        "2147483648",
        "9" * 45,
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    rows = [
        {
            name: rng.choice(bad_values if rng.random() < 0.1 else pool)
            for name, pool in typical_values.items()
        }
        for _ in range(250)
    ]
    blank_rows = [{}, dict.fromkeys(typical_values, f" {NBSP}")]
    return [
        row | {"sheet_row": row_no} for row_no, row in enumerate(rows + blank_rows, 2)
    ]
