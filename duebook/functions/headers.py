"""Normalize and disambiguate column names in header arrays and DataFrame schemas."""

import re
from collections.abc import Collection, Sequence
from itertools import count

from duebook.functions.text import WHITE_SPACE, trimmed


def normalize_header_names(header: str) -> str:
    """Normalize an array of names, e.g. `` Policy-Id `` to ``policyid``, ``Amt ($)`` to ``amt_``.

    Trims each name, replaces inner whitespace with ``_``, removes all characters except letters,
    digits and ``_``, and lowercases the result.
    """
    underscored = rf"regexp_replace({trimmed('name')}, r'(?U)\s+', '_')"
    normalized = rf"lower(regexp_replace({underscored}, r'[^\p{{L}}\p{{N}}_]', ''))"
    return f"transform({header}, name -> {normalized})"


def disambiguate_header_names(names: str) -> str:
    """Append the lowest unused suffix (``_1``, ``_2``, ...) to each duplicate name in an array."""
    prior_occurrences = (
        f"size(filter(slice({names}, 1, place), earlier -> earlier = name))"
    )
    candidates = (
        f"transform(sequence(1, size({names})), suffix -> concat(name, '_', suffix))"
    )
    return f"""transform({names}, (name, place) -> IF(
        array_position({names}, name) = place + 1,
        name,
        element_at(array_except({candidates}, {names}), {prior_occurrences})))"""


def find_name_positions(name: str, names: str) -> str:
    """Return the zero-based indices of ``name`` in an array of names."""
    return f"filter(sequence(0, size({names}) - 1), place -> {names}[place] = {name})"


def normalize_column_name(name: str) -> str:
    """Normalize a DataFrame column name using the same rules as ``normalize_header_names``."""
    words = re.findall(f"[^{WHITE_SPACE}]+", name)
    return re.sub(r"\W", "", "_".join(words)).lower()


def disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate DataFrame column names in the same way as ``disambiguate_header_names``."""
    unique_names: list[str] = []
    for name in names:
        if name in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in count(1))
            unique_names.append(
                next(
                    candidate
                    for candidate in candidates
                    if candidate not in (*names, *unique_names)
                )
            )
        else:
            unique_names.append(name)
    return unique_names


def get_base_column_name(name: str, names: Collection[str]) -> str:
    """Return ``region`` for ``region_1`` if both are in ``names``; otherwise the name unchanged.

    Suffixes are sequential, so ``phone_2`` is a duplicate of ``phone`` only if ``phone_1`` exists.
    """
    suffix_match = re.fullmatch(r"(.*)_([1-9][0-9]*)", name)
    if not suffix_match or suffix_match[1] not in names:
        return name
    is_sequential = all(
        f"{suffix_match[1]}_{suffix}" in names
        for suffix in range(1, int(suffix_match[2]))
    )
    return get_base_column_name(suffix_match[1], names) if is_sequential else name


def build_staging_column_names(
    raw_names: Sequence[str], twins: Collection[str]
) -> list[str]:
    """Normalize column names and resolve collisions with ``_1``, ``_2`` suffixes.

    A name that only resembles a suffixed duplicate, such as ``Phone 1`` alongside ``Phone``, gets a
    trailing ``_`` so that it is not merged. Raw names listed in ``twins`` are known duplicates.
    """
    normalized_names = [normalize_column_name(name) for name in raw_names]
    unique_names = disambiguate_column_names(normalized_names)

    def escape_false_duplicate(raw_name: str, name: str) -> str:
        if (raw_name == name and raw_name in twins) or get_base_column_name(
            name, unique_names
        ) == name:
            return name
        candidates = (name + "_" * suffix_length for suffix_length in count(1))
        return next(
            candidate for candidate in candidates if candidate not in normalized_names
        )

    return disambiguate_column_names(
        list(map(escape_false_duplicate, raw_names, normalized_names))
    )
