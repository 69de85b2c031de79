"""The data contract for office feeds, defined independently of the library to catch its errors."""

# Null markers written by the offices' tools.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Canonical columns in schema order, mapped to the aliases used in feeds.
ALIASES = {
    "customer_id": ["id", "cust_id"],
    "customer_name": [
        "customer_full_name",
        "customer",
        "customerfirstname",
        "customer_first_name",
        "customer_last_name",
        "customer_lastname",
    ],
    "customer_segment": [],
    "marital_status": ["maritial_status", "maritalstatus"],
    "gender": ["sex"],
    "dob": ["date_of_birth", "birth_date", "data_of_birth"],
    "effective_start_dt": ["effective_start_date", "effective_start"],
    "effective_end_dt": ["effective_end_date", "effective_end"],
    "policy_type_id": ["policy_typeid"],
    "policy_type": ["policy_type_desc"],
    "policy_type_desc": ["policytypedesc"],
    "policy_id": ["policyid"],
    "policy_name": [],
    "premium_amt": ["premium_amount", "premium_amt_paid"],
    "policy_term": ["term"],
    "policy_start_dt": ["policy_start_date", "policy_start"],
    "policy_end_dt": ["policy_end_date", "policy_end"],
    "next_premium_dt": ["next_premium_date", "next_premium"],
    "actual_premium_paid_dt": ["actual_premium_paid_date", "actual_premium_date"],
    "country": [],
    "region": [],
    "state_or_province": ["state", "province"],
    "city": [],
    "postal_code": ["postalcode", "zip", "zipcode"],
    "total_policy_amt": ["total_policy_amount"],
    "premium_amt_paid_tilldate": ["premium_amt_paid_till_date"],
}
DATE_COLUMNS = [name for name in ALIASES if name == "dob" or name.endswith("_dt")]
AMOUNT_COLUMNS = [name for name in ALIASES if "_amt" in name]

# Columns title-cased during cleaning, and the row hash's input columns in hashing order.
TITLE_CASE_COLUMNS = [
    "country",
    "region",
    "state",
    "city",
    "policy_type",
    "marital_status",
    "postal_code",
    "customer_name",
    "customer_first_name",
    "customer_last_name",
]
HASH_COLUMNS = [
    "customer_id",
    "policy_id",
    "policy_type",
    "payment_date",
    "premium_amt",
    "region",
    "next_premium_dt",
    "actual_premium_paid_dt",
]
