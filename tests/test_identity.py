"""Test customer identity resolution. All personal data in these tests is synthetic."""

import datetime
import random
import re
from collections import Counter, defaultdict

from duebook.identity.matching import suggest_matches
from duebook.identity.queries import (
    customer_identity_clusters,
    match_customers_fuzzy,
    merge_customer_profiles,
)
from duebook.layout import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, PERSON_COLUMNS
from tests.support.graphs import find_connected_components
from tests.support.rows import (
    assert_same_rows,
    read_rows,
    records,
    collect_sorted_tuples,
)


def reference_clusters(master_rows):
    """Map each customer ID to the lowest ID transitively linked to it by shared match keys."""
    ids_by_match_key = defaultdict(set)
    for row in (row for row in master_rows if row["customer_id"] is not None):
        name_tokens = (row["customer_name"] or "").lower().split()
        if name_tokens and re.fullmatch(r"(mr|mrs|ms|dr)\.?", name_tokens[0]):
            del name_tokens[0]
        has_match_key = len(name_tokens) > 1 and row["dob"] not in (
            None,
            datetime.date(1900, 1, 1),
        )
        match_key = (row["dob"], *name_tokens) if has_match_key else row["customer_id"]
        ids_by_match_key[match_key].add(row["customer_id"])
    return find_connected_components(ids_by_match_key.values())


def test_clusters_match_reference_implementation(spark, data_dir):
    roots = reference_clusters(read_rows(data_dir, "policy_records"))
    cluster_sizes = Counter(roots.values())

    assert collect_sorted_tuples(customer_identity_clusters(spark, data_dir)) == sorted(
        (customer, root, cluster_sizes[root]) for customer, root in roots.items()
    )


def test_profiles_keep_latest_known_values_per_cluster(spark, data_dir):
    def is_known(value):
        return (
            value not in (None, datetime.date(1900, 1, 1))
            and str(value).strip(" ") != ""
        )

    def recency_key(row):
        return row["feed_day"] is not None, row["feed_day"], row["record_id"]

    all_rows = read_rows(data_dir, "policy_records")
    master_rows = [row for row in all_rows if row["customer_id"] is not None]
    roots = reference_clusters(master_rows)
    profiles = {}
    for root, size in Counter(roots.values()).items():
        profiles[root] = {"cluster_id": root, "customer_ids": size, "records": 0}
        profiles[root] |= dict.fromkeys(CUSTOMER_COLUMNS)
    for row in sorted(master_rows, key=recency_key):
        profile = profiles[roots[row["customer_id"]]]
        profile["records"] += 1
        for column_group in [*([name] for name in PERSON_COLUMNS), ADDRESS_COLUMNS]:
            if all(is_known(row[name]) for name in column_group):
                profile |= {name: row[name] for name in column_group}

    assert_same_rows(merge_customer_profiles(spark, data_dir), list(profiles.values()))


def test_each_fuzzy_rule_matches_without_false_positives(spark):
    people = {
        "0 original": ("Ms. Renee Example", "1980-03-07", "01234"),
        "same_details": ("RENÉE Q  EXAMPLE", "1980-03-07", "1234-5678"),
        "misspelt_name": ("Renee Exmaple", "1980-03-07", "01234"),
        "moved": ("Renee Example", "1980-03-07", "55555"),
        "mistyped_birth_date": ("Renee Example", "1980-07-03", "01234"),
        "other_or_no_last_name": ("Renee", "1980-03-07", "01234"),
        "shortened_first_name": ("R. Example", "1980-03-07", "01234"),
        "misspelt_and_moved": ("Rene Example", "1980-03-07", None),
        "no_birth_date": ("Renee Example", "1900-01-01", "01234"),
        "twin": ("Tom Example", "1980-03-07", "01234"),
        "twin with one initial": ("Rita Example", "1975-05-05", "01234"),
        "that one's twin": ("Rudi Example", "1975-05-05", "01234"),
        "parent": ("Renee Example", "1950-11-30", "01234"),
        "namesake": ("Renee Example", "1955-11-30", "99999"),
        "nameless": (None, "1980-03-07", "01234"),
        "blank": (" ", "1980-03-07", "01234"),
    }
    columns = ("customer_id", "customer_name", "dob", "postal_code")
    input_df = records(
        spark, *(dict(zip(columns, (key, *details))) for key, details in people.items())
    )

    matches = collect_sorted_tuples(
        suggest_matches(input_df), "customer_id", "matched_id", "rule"
    )

    assert matches == sorted((rule, "0 original", rule) for rule in list(people)[1:9])


def test_fuzzy_matching_precision_and_recall_on_synthetic_data(spark):
    rng = random.Random(1)

    def generate_name():
        return "".join(rng.choices("bdgklmnprst", k=1) + rng.choices("aeioulnrst", k=5))

    def generate_dob():
        return datetime.date(1940, 1, 1) + datetime.timedelta(rng.randrange(22_000))

    rows, expected_pairs = [], set()
    for i in range(600):
        first = generate_name()
        last = generate_name()
        dob = generate_dob()
        postal_code = str(rng.randrange(1, 60))
        duplicate = rng.choice(
            [
                (f"{first} {last[:2]}{last[3:]}", dob, postal_code),
                (f"{first[:3]} {last}", dob, postal_code),
                (f"{first} {generate_name()}", dob, postal_code),
                (f"Dr. {first} {last}", dob, "999"),
                (f"{first} {last}", dob.replace(day=1), postal_code),
                (f"{first} {last}", None, postal_code),
            ]
        )
        non_match = rng.choice(
            [
                (f"{first[0]}{generate_name()} {last}", dob, postal_code),
                (f"{generate_name()} {last}", generate_dob(), postal_code),
                (f"{first} {last}", generate_dob(), postal_code),
                (f"{first} {last}", generate_dob(), "998"),
            ]
        )
        for suffix, details in zip(
            "abc", [(f"{first} {last}", dob, postal_code), duplicate, non_match]
        ):
            columns = ("customer_id", "customer_name", "dob", "postal_code")
            rows.append(dict(zip(columns, (f"{i}{suffix}", *details))))
        expected_pairs.add((f"{i}b", f"{i}a"))

    actual_pairs = set(
        collect_sorted_tuples(
            suggest_matches(records(spark, *rows)), "customer_id", "matched_id"
        )
    )

    true_positives = len(actual_pairs & expected_pairs)
    assert (
        true_positives / len(actual_pairs) >= 0.99
        and true_positives / len(expected_pairs) >= 0.99
    )


def test_identical_customers_yield_one_match_per_duplicate(spark):
    shared_fields = {"customer_name": "Group Account", "dob": "1980-01-02"}
    input_df = records(
        spark, *(shared_fields | {"customer_id": f"{i:04}"} for i in range(2000))
    )

    assert collect_sorted_tuples(
        suggest_matches(input_df).groupBy("matched_id").count()
    ) == [("0000", 1999)]


def test_fuzzy_matches_cover_exact_clusters_without_overmatching(spark, sample_dir):
    exact_roots = reference_clusters(read_rows(sample_dir, "policy_records"))

    pairs = collect_sorted_tuples(
        match_customers_fuzzy(spark, sample_dir), "customer_id", "matched_id"
    )

    fuzzy_roots = find_connected_components(pairs)
    exact_links = {
        customer: root for customer, root in exact_roots.items() if customer != root
    }
    assert all(
        fuzzy_roots[customer] == fuzzy_roots[root]
        for customer, root in exact_links.items()
    )
    assert sum(customer != root for customer, root in fuzzy_roots.items()) < 1.5 * len(
        exact_links
    )
