"""String cleaning: trimming, missing-value handling and capitalization."""

from collections.abc import Iterable

from duebook.functions.sql import literal, literal_list

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))

# Placeholders that export tools write for missing values.
PLACEHOLDERS = ("", "nan", "None")

# Matches ASCII text that is already in title case.
_TITLE_CASE_PATTERN = r"^(?:[A-Z][a-z]*+(?![A-Z])|[ -@])*+\z"


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only ASCII spaces.

    Most values start and end with visible ASCII, and checking for that is much faster than trimming.
    """
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def unless_placeholder(text: str) -> str:
    """Replace a placeholder with null (case-sensitive)."""
    return f"IF({text} IN ({literal_list(PLACEHOLDERS)}), NULL, {text})"


def present(text: str) -> str:
    """Return the trimmed text, or null if the result is a placeholder."""
    return unless_placeholder(trimmed(text))


def usable(text: str) -> str:
    """Like ``present``, but case-insensitive. Used when coalescing duplicate columns."""
    placeholders = literal_list(placeholder.lower() for placeholder in PLACEHOLDERS)
    return f"IF(lower({trimmed(text)}) IN ({placeholders}), NULL, {trimmed(text)})"


def is_filled(text: str) -> str:
    """Check whether text contains a non-space character; null for null input."""
    return f"trim({text}) != ''"


def title_cased(text: str) -> str:
    """Capitalise each run of letters: ``mary-jo o'NEIL`` becomes ``Mary-Jo O'Neil``.

    ``initcap`` only capitalises after a space, so each run borrows one and gives it back.
    """
    padded = rf"regexp_replace({text}, r'\p{{L}}+', ' $0')"
    capitalized = rf"regexp_replace(initcap({padded}), r' (?=\p{{L}})', '')"
    return f"IF({text} RLIKE r'{_TITLE_CASE_PATTERN}', {text}, {capitalized})"


def concat_non_null(parts: Iterable[str]) -> str:
    """Concatenate the non-null parts with single spaces; null if the result is empty."""
    return f"nullif(concat_ws(' ', {', '.join(parts)}), '')"
