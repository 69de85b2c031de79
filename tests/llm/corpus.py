"""Helpers for building small test corpora. All words and sentences are synthetic."""

import random

import pyarrow as pa

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "row_key",
    "node",
    "root",
    "size",
    "range",
    "position",
    "data",
    "file",
    "folder",
    "verdict",
    "source_key",
    "count",
    "_slice",
    "_salt",
    "a.b",
)

_SYLLABLES = {
    "en": "th an ing er ly sh wh ou ed ble".split(),
    "de": "sch ei ung ver ich keit au ün zu lich".split(),
    "ru": "ств ни ко пр ов ая щи ть го ль".split(),
}
_COMMON_WORDS = {
    "en": ["the", "of", "is"],
    "de": ["der", "und", "ist"],
    "ru": ["и", "на", "не"],
}


def generate_text(seed, num_words, lang="en"):
    """Generate ``num_words`` words resembling ``lang``; texts with the same seed share a prefix."""
    rng = random.Random(f"{seed} {lang}")

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(_COMMON_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 5)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text, num_replacements, seed):
    """Replace randomly chosen words in ``text`` with words that occur nowhere else."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, column_types):
    """Create a DataFrame of up to three partitions from tuples, which may omit trailing values."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).coalesce(3)


def documents(spark, rows):
    """Create a documents DataFrame from tuples of id, text and optional language and source."""
    return table(spark, rows, DOCUMENT_TYPES)


def add_colliding_columns(df, *output_columns):
    """Add string columns that collide with the operators' internal columns and ``output_columns``."""
    names = dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_columns])
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def assert_colliding_columns_preserved(rows, *output_columns):
    """Assert that the values from ``add_colliding_columns`` are intact, except ``output_columns``."""
    assert {
        row[name]
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in output_columns
    } == {"mine"}
