"""Standardize and validate categorical columns: country, gender, policy type, term and region."""

from collections.abc import Collection

from duebook.functions.sql import literal, literal_list
from duebook.functions.text import PLACEHOLDERS, is_filled
from duebook.layout import ADDRESS_COLUMNS

# Home country aliases, lowercased with dots and whitespace removed.
HOME_COUNTRY_KEYS = ("us", "usa", "unitedstates", "unitedstatesofamerica")

# Rules for classifying a value against the home country, in evaluation order.
COUNTRY_RULES = ("missing", "known", "contains_united", "default")

# Months between installments, keyed by lowercase policy term.
TERM_MONTHS = {
    "monthly": 1,
    "quarterly": 3,
    "semiannual": 6,
    "half yearly": 6,
    "annual": 12,
}


def country_key(country: str) -> str:
    """Lowercase a country and remove dots and whitespace; null becomes ''."""
    return rf"regexp_replace(lower(coalesce({country}, '')), r'(?U)[.\s]', '')"


def classify_country(key: str) -> str:
    """Return the first rule in ``COUNTRY_RULES`` that matches a country key."""
    placeholders = literal_list(placeholder.lower() for placeholder in PLACEHOLDERS)
    return f"""CASE
        WHEN {key} IN ({placeholders}) THEN 'missing'
        WHEN {key} IN ({literal_list(HOME_COUNTRY_KEYS)}) THEN 'known'
        WHEN contains({key}, 'united') THEN 'contains_united'
        ELSE 'default' END"""


def relabel_country(
    country: str, label: str, rules: Collection[str] = COUNTRY_RULES
) -> str:
    """Replace countries classified under one of ``rules`` with ``label``; leave others unchanged."""
    if set(rules) >= set(COUNTRY_RULES):
        return literal(label)
    matches_rule = f"array_contains(array({literal_list(rules)}), {classify_country(country_key(country))})"
    return f"IF({matches_rule}, {literal(label)}, {country})"


def gender_label(gender: str, otherwise: str) -> str:
    """Map m/male to ``Male`` and f/female to ``Female``, ignoring case."""
    return f"""CASE
        WHEN lower(trim({gender})) IN ('m', 'male') THEN 'Male'
        WHEN lower(trim({gender})) IN ('f', 'female') THEN 'Female'
        ELSE {otherwise} END"""


def is_valid_policy_type(policy_type: str = "policy_type") -> str:
    """Check that a policy type is neither blank nor a spreadsheet zero date; null for null input."""
    return f"({is_filled(policy_type)} AND NOT contains({policy_type}, '1900'))"


def term_months(policy_term: str) -> str:
    """Return the number of months between installments; null for a non-recurring term."""
    when_clauses = " ".join(
        f"WHEN {literal(term)} THEN {months}" for term, months in TERM_MONTHS.items()
    )
    return f"CASE lower(trim({policy_term})) {when_clauses} END"


def has_full_address() -> str:
    """Check that all address columns are non-null, as required to assign an address key."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in ADDRESS_COLUMNS) + ")"


def reportable_region() -> str:
    """Return the region for regional reports; null if it is blank or any address column is null."""
    return f"IF({has_full_address()} AND {is_filled('region')}, region, NULL)"
