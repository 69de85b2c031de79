"""Parse the CSV dialect used by the feeds.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a double quote
extends to its closing quote and may contain commas, line breaks and escaped (doubled) quotes; any
other quote is literal. A leading byte order mark and empty lines are ignored.

Spark's CSV source is unsuitable for these feeds: it applies one header to every file by position,
does not number rows, and does not report unclosed quotes or extra empty fields.
"""

from duebook.functions.sql import literal_list

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Values treated as null. Matching is case-sensitive and covers the whole field.
NULL_MARKERS = (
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

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
OPENING_QUOTE_PATTERN = r'(?<![^,\n])"'
RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|{OPENING_QUOTE_PATTERN}{QUOTED_TEXT_PATTERN}"?|"|\r(?!\n))++'
)
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def _strip_bom(text: str) -> str:
    return f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def records(text: str) -> str:
    """Split a file's text into records, starting with the header."""
    return f"regexp_extract_all({_strip_bom(text)}, r'{RECORD_PATTERN}', 0)"


def first_record(text: str) -> str:
    """Return a file's header record, or '' if it has none."""
    return f"regexp_extract({_strip_bom(text)}, r'{RECORD_PATTERN}', 0)"


def has_unclosed_quote(record: str) -> str:
    """Check whether a record ends in an unterminated quoted field."""
    return rf"""({record} RLIKE r'^(?:{_FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z')"""


def _split_raw_fields(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), r'({_FIELD_PATTERN}),', 1)"


def field_count(record: str) -> str:
    """Count the fields in a record."""
    without_quoted_text = f"""regexp_replace({record}, r'{OPENING_QUOTE_PATTERN}{QUOTED_TEXT_PATTERN}"?', '')"""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    return f"""IF(contains({record}, '"'), size(split({without_quoted_text}, ',')), {comma_count} + 1)"""


def split_fields(record: str) -> str:
    """Split a record into fields and unquote them, preserving whitespace."""
    quoted_text = f"""replace(regexp_extract(field, r'^"({QUOTED_TEXT_PATTERN})', 1), '""', '"')"""
    trailing_text = f"""regexp_replace(field, r'^"{QUOTED_TEXT_PATTERN}"', '')"""
    unquoted = (
        f"""IF(startswith(field, '"'), concat({quoted_text}, {trailing_text}), field)"""
    )
    return f"""IF(
        contains({record}, '"'),
        transform({_split_raw_fields(record)}, field -> {unquoted}),
        split({record}, ','))"""


def nullify_missing_marker(field: str) -> str:
    """Replace a missing-value marker with null."""
    return f"IF({field} IN ({literal_list(NULL_MARKERS)}), NULL, {field})"
