"""Test license detection and directory inheritance. Files and copyright holders are fictional."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from duebook.llm.licenses import scan_licenses
from tests.llm.corpus import generate_text, table
from tests.support.rows import collect_dicts, collect_sorted_tuples

FILE_TYPES = {"path": pa.string(), "text": pa.string()}

MIT = """Copyright (c) 2021 Example Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, subject to the following conditions:

The above copyright notice shall be included in all copies of the Software.
"""
LGPL_HEADER = """# Sorts things.
#
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
import os
"""


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "the alpha license, version 1.0"),
        ("B", "the beta beta license"),
    ]
    notice = "see the beta license license"

    def count_terms(text):
        words = re.findall(r"[\w.]+", text)
        return Counter([*words, *pairwise(words)])

    def compute_tf_idf(text):
        doc_frequencies = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(3 / (1 + doc_frequencies[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    result_df = scan_licenses(
        table(spark, [("x", notice)], FILE_TYPES), templates, min_similarity=0.1
    )

    cosine = sum(
        weight * compute_tf_idf(templates[1][1]).get(term, 0)
        for term, weight in compute_tf_idf(notice).items()
    )
    assert collect_sorted_tuples(result_df, "license", "similarity") == [
        ("B", pytest.approx(cosine, abs=1e-6))
    ]


def detect_licenses_in_isc_folder(spark, texts, templates=None):
    """Return the license detected for each text when it is a file in an ISC-licensed directory."""
    files = [(f"{i}.txt", text) for i, text in enumerate(texts)]
    files_df = table(spark, [("LICENSE", "ISC License"), *files], FILE_TYPES)
    license_by_path = dict(
        collect_sorted_tuples(scan_licenses(files_df, templates), "path", "license")
    )
    return {text: license_by_path[path] for path, text in files}


def test_detects_header_without_license_keyword(spark):
    expected = {
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "// BSD 3-Clause\nint x;": "BSD-3-Clause",
        "# Apache 2.0\nimport os": "Apache-2.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "MPL 2.0": "MPL-2.0",
        "# MIT": "MIT",
        "Mit oder ohne Zucker?\nMit.": "ISC",
    }

    assert detect_licenses_in_isc_folder(spark, expected) == expected


def test_detects_notice_inline_with_other_text(spark):
    prefix = generate_text(1, 200)
    suffix = generate_text(2, 200)
    expected = {
        "Small helper that parses dates quickly. Released under the MIT License.": "MIT",
        "Holiday photos Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{prefix} Licensed under the Apache License, Version 2.0 {suffix}": "Apache-2.0",
        f"{prefix}. CC0 1.0\nUniversal. {suffix}": "CC0-1.0",
        "Copyright (c) 2020 Jane Doe, released under the MIT License.": "MIT",
        "© 2020 Jane Doe BSD 3-Clause": "BSD-3-Clause",
        f"{LGPL_HEADER}\n{prefix} unlike the MIT License {suffix}": "LGPL-2.1",
        "Komm bald! MIT! Oder ohne.": "ISC",
        f"{prefix} she studied at the MIT and knew all rights {suffix}": "ISC",
    }

    assert detect_licenses_in_isc_folder(spark, expected) == expected


def test_detects_custom_template_after_copyright_statement(spark):
    templates = [
        ("ISC", "ISC License"),
        ("A", "nur für den internen Gebrauch bestimmt"),
    ]
    expected = {
        "© 2020 Beispiel GmbH nur für den internen Gebrauch": "A",
        "© 2020 Beispiel": "ISC",
    }

    assert detect_licenses_in_isc_folder(spark, expected, templates) == expected


def test_pruning_preserves_custom_template_matches(spark):
    templates = [
        ("A", "nur für den internen Gebrauch"),
        ("B", "frei für jeden Gebrauch"),
    ]
    rng = random.Random(1)
    words = "nur für den internen Gebrauch frei jeden Tag Hund".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(300)]
    files_df = table(
        spark, [(str(i), text) for i, text in enumerate(texts)], FILE_TYPES
    )

    def find_matches(min_similarity):
        matches_df = scan_licenses(files_df, templates, min_similarity).filter(
            "license IS NOT NULL"
        )
        return collect_sorted_tuples(matches_df, "similarity", "path", "license")

    unpruned = find_matches(0)
    threshold = sorted(unpruned)[len(unpruned) * 3 // 4][0]
    assert find_matches(threshold) == [
        match for match in unpruned if match[0] >= threshold
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(scan_licenses(table(spark, [], FILE_TYPES))) == []
