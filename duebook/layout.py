"""Schemas for the feeds and the master table, and the column aliases used by feeds."""

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# The 26 canonical columns of a standardized record, in order, with their types.
CANONICAL_TYPES = {
    "customer_id": "string",
    "customer_name": "string",
    "customer_segment": "string",
    "marital_status": "string",
    "gender": "string",
    "dob": "date",
    "effective_start_dt": "date",
    "effective_end_dt": "date",
    "policy_type_id": "string",
    "policy_type": "string",
    "policy_type_desc": "string",
    "policy_id": "string",
    "policy_name": "string",
    "premium_amt": AMOUNT_TYPE,
    "policy_term": "string",
    "policy_start_dt": "date",
    "policy_end_dt": "date",
    "next_premium_dt": "date",
    "actual_premium_paid_dt": "date",
    "country": "string",
    "region": "string",
    "state_or_province": "string",
    "city": "string",
    "postal_code": "string",
    "total_policy_amt": AMOUNT_TYPE,
    "premium_amt_paid_tilldate": AMOUNT_TYPE,
}

# Normalized feed headers that map to each canonical column, in priority order.
COLUMN_ALIASES = {
    "customer_id": ("id", "cust_id"),
    "customer_name": (
        "customer_full_name",
        "customer",
        "customerfirstname",
        "customer_first_name",
        "customer_last_name",
        "customer_lastname",
    ),
    "marital_status": ("maritial_status", "maritalstatus"),
    "gender": ("sex",),
    "dob": ("date_of_birth", "birth_date", "data_of_birth"),
    "effective_start_dt": ("effective_start_date", "effective_start"),
    "effective_end_dt": ("effective_end_date", "effective_end"),
    "policy_type_id": ("policy_typeid",),
    "policy_type": ("policy_type_desc",),
    "policy_type_desc": ("policytypedesc",),
    "policy_id": ("policyid",),
    "premium_amt": ("premium_amount", "premium_amt_paid"),
    "policy_term": ("term",),
    "policy_start_dt": ("policy_start_date", "policy_start"),
    "policy_end_dt": ("policy_end_date", "policy_end"),
    "next_premium_dt": ("next_premium_date", "next_premium"),
    "actual_premium_paid_dt": ("actual_premium_paid_date", "actual_premium_date"),
    "state_or_province": ("state", "province"),
    "postal_code": ("postalcode", "zip", "zipcode"),
    "total_policy_amt": ("total_policy_amount",),
    "premium_amt_paid_tilldate": ("premium_amt_paid_till_date",),
}

# Master record schema: ingestion metadata followed by the canonical columns.
RECORD_TYPES = {
    "record_id": "bigint",
    "source_file": "string",
    "feed_region": "string",
    "feed_day": "int",
    "batch_date": "date",
    "received_at": "timestamp",
    **CANONICAL_TYPES,
}

FEE_RULE_TYPES = {
    "rule_id": "bigint",
    "region": "string",
    "due_month": "int",
    "min_days": "int",
    "max_days": "int",
    "flat_fee": AMOUNT_TYPE,
    "pct_fee": "decimal(9,4)",
    "priority": "int",
}

CANONICAL_COLUMNS = tuple(CANONICAL_TYPES)
DATE_COLUMNS = tuple(name for name, dtype in CANONICAL_TYPES.items() if dtype == "date")
AMOUNT_COLUMNS = tuple(
    name for name, dtype in CANONICAL_TYPES.items() if dtype == AMOUNT_TYPE
)
ADDRESS_COLUMNS = ("country", "region", "state_or_province", "city", "postal_code")
PERSON_COLUMNS = (
    "customer_name",
    "customer_segment",
    "marital_status",
    "gender",
    "dob",
)
CUSTOMER_COLUMNS = PERSON_COLUMNS + ADDRESS_COLUMNS
POLICY_COLUMNS = (
    "policy_name",
    "policy_type_id",
    "policy_type",
    "policy_type_desc",
    "policy_term",
)

# Lineage metadata derived from the source file path.
LINEAGE_COLUMNS = ("source_file", "region", "detected_day", "batch_date")

# A holding is one customer's coverage under one product; an installment is one of its due dates.
HOLDING_KEY = ("customer_id", "policy_id")
INSTALLMENT_KEY = (*HOLDING_KEY, "next_premium_dt")


def to_ddl_schema(column_types: dict[str, str]) -> str:
    """Return the DDL schema for a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
