"""Suggest duplicate customer IDs by fuzzy matching on names and birth dates.

Each rule derives match keys from a customer's details, omitting only the part in which it
tolerates an error. Matching then reduces to key equality, so there are no candidate pairs to
score and no risk of oversized blocks.
"""

import unicodedata
from typing import NamedTuple

from pyspark.sql import DataFrame

from duebook.functions.sql import literal, aliased_columns
from duebook.identity.clusters import KNOWN_DOB, NORMALIZED_NAME
from duebook.operators.components import link_to_min_node
from duebook.runtime import checkpointed, get_shuffle_partitions


class MatchRule(NamedTuple):
    """A rule that combines each ``item`` in ``variants`` with the ``exact`` columns into a match key.

    ``spelled`` is the expression that maps an item to its key component. Two customers sharing a
    key match if the ``vouches`` predicate is true for at least one of them.
    """

    score: float
    variants: str
    exact: tuple[str, ...]
    spelled: str = "item"
    vouches: str = "true"


# Symmetric delete: strings that differ by one substitution, deletion, insertion or adjacent
# transposition become equal after deleting at most one character from each.
_NAME_POSITIONS = "sequence(1, length(full_name) + 1)"
_NAME_DELETION_VARIANT = "overlay(full_name PLACING '' FROM item FOR 1)"

# Date variants that omit the day, month or year, or ignore the order of day and month.
_DOB_VARIANTS = """array(
    date_format(dob, 'yyyy-MM-'), date_format(dob, 'yyyy--dd'), date_format(dob, '-MM-dd'),
    concat(year(dob), '/', least(month(dob), day(dob)), '/', greatest(month(dob), day(dob))))"""

# Scores rank the rules for manual review; they are not probabilities.
MATCH_RULES = {
    "same_details": MatchRule(0.99, "array(full_name)", ("dob", "postal_code")),
    "misspelt_name": MatchRule(
        0.95, _NAME_POSITIONS, ("dob", "postal_code"), _NAME_DELETION_VARIANT
    ),
    "moved": MatchRule(0.9, "array(full_name)", ("dob",)),
    "mistyped_birth_date": MatchRule(0.85, _DOB_VARIANTS, ("full_name", "postal_code")),
    "other_or_no_last_name": MatchRule(
        0.8, "array(first_name)", ("dob", "postal_code")
    ),
    # One first name must be a prefix of the other, or twin siblings would match on a shared initial.
    "shortened_first_name": MatchRule(
        0.75,
        "sequence(1, length(first_name))",
        ("last_name", "dob", "postal_code"),
        spelled="left(first_name, item)",
        vouches="item = length(first_name)",
    ),
    "misspelt_and_moved": MatchRule(
        0.7, _NAME_POSITIONS, ("dob",), _NAME_DELETION_VARIANT
    ),
    "no_birth_date": MatchRule(
        0.6, "array(full_name)", ("postal_code",), vouches="dob IS NULL"
    ),
}

# Maps lowercase accented Latin letters to their ASCII base letters.
_ASCII_FOLDING_MAP = {
    letter: unicodedata.name(letter).split()[3].lower()
    for letter in map(chr, range(0xE0, 0x180))
    if unicodedata.name(letter).startswith("LATIN SMALL LETTER")
    and unicodedata.name(letter).split()[4:5] == ["WITH"]
}


def _normalize_customer_details(records: DataFrame) -> DataFrame:
    """Deduplicate each customer's name, birth date and postal code, then normalize for matching."""
    accented_chars = literal("".join(_ASCII_FOLDING_MAP))
    ascii_chars = literal("".join(_ASCII_FOLDING_MAP.values()))
    unaccented_name = f"translate({NORMALIZED_NAME}, {accented_chars}, {ascii_chars})"
    name = rf"trim(regexp_replace({unaccented_name}, r'[^\p{{L}} ]', ''))"
    postal_code = "regexp_replace(trim(postal_code), '^0+|-.*', '')"
    return (
        records.filter("customer_id IS NOT NULL")
        .select("customer_id", "customer_name", "dob", "postal_code")
        .distinct()
        .selectExpr(
            "customer_id",
            f"split(nullif({name}, ''), ' +') AS words",
            f"{KNOWN_DOB} AS dob",
            f"nullif({postal_code}, '') AS postal_code",
        )
        .selectExpr(
            "* EXCEPT (words)",
            "words[0] AS first_name",
            "IF(size(words) > 1, element_at(words, -1), NULL) AS last_name",
        )
        .selectExpr("*", "concat(first_name, ' ', last_name) AS full_name")
    )


def _build_match_keys(rule_name: str, rule: MatchRule) -> str:
    """Build a rule's match keys as 16-byte hashes; a key is null if any component is null."""
    key_parts = ", '|', ".join([literal(rule_name), rule.spelled, *rule.exact])
    key_fields = f"unhex(md5(concat({key_parts}))) AS match_key, '{rule_name}' AS rule, {rule.vouches} AS vouches"
    return (
        f"coalesce(transform({rule.variants}, item -> struct({key_fields})), array())"
    )


def suggest_matches(records: DataFrame) -> DataFrame:
    """Return ``customer_id`` and a lower ``matched_id``, with the best ``rule`` and its ``score``.

    Each ID is paired with the minimum ID that shares its match key. Pass the two ID columns
    to ``connected_components`` to group accepted matches into one cluster per person.
    """
    key_exprs = ", ".join(
        _build_match_keys(name, rule) for name, rule in MATCH_RULES.items()
    )
    # Each row explodes into dozens of keys, so use more partitions than the input size suggests.
    details = checkpointed(
        _normalize_customer_details(records).repartition(
            get_shuffle_partitions(records.sparkSession)
        )
    )
    match_keys = details.selectExpr(
        "customer_id", f"inline(concat({key_exprs}))"
    ).dropna()
    score_entries = ", ".join(
        f"'{name}', {rule.score}D" for name, rule in MATCH_RULES.items()
    )
    return (
        link_to_min_node(match_keys, "match_key", "customer_id", "vouches")
        .selectExpr("*", "lowest AS matched_id", f"map({score_entries})[rule] AS score")
        .groupBy("customer_id", "matched_id")
        .agg(*aliased_columns(rule="max_by(rule, score)", score="max(score)"))
    )
