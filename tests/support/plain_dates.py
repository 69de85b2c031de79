"""Pure-Python reference for date format inference that tries a list of formats on every cell."""

import datetime
import re
from collections import Counter
from contextlib import suppress
from functools import cache

from tests.support.feed_terms import ALIASES, DATE_COLUMNS
from tests.support.plain_rules import normalize_header, trim_to_null

DATE_COLUMN_NAMES = {
    name for canonical in DATE_COLUMNS for name in (canonical, *ALIASES[canonical])
}

# Each format's vote when it is a cell's only match: 1 for day-first, -1 for month-first, 0 neutral.
_DATE_FORMAT_VOTES = {
    separator.join(fields): vote
    for separator in "-/. "
    for year in ("%Y", "%y")
    for *fields, vote in [
        ("%m", "%d", year, -1),
        ("%d", "%m", year, 1),
        ("%Y", "%m", "%d", 0),
        ("%d", "%b", year, 0),
        ("%d", "%B", year, 0),
    ]
} | {"%b %d, %Y": 0, "%B %d, %Y": 0}


@cache
def _parse_date_candidates(cell):
    value = re.sub(r"[ T]\d+:[\d:]+$", "", trim_to_null(cell) or "")
    candidates = {}
    for date_format, vote in (
        {"%Y%m%d": 0} if re.fullmatch(r"\d{8}", value) else _DATE_FORMAT_VOTES
    ).items():
        with suppress(ValueError):
            candidates[vote] = (
                datetime.datetime.strptime(value, date_format).date().isoformat()
            )
    return candidates


def with_iso_dates(rows):
    """Convert date cells to ISO in place, resolving ambiguity by column, then file, majority."""
    date_cells = [
        (row, col_index, _parse_date_candidates(cell))
        for row in rows
        for col_index, cell in enumerate(row["cells"])
        if normalize_header(row["header"][col_index]) in DATE_COLUMN_NAMES
    ]
    net_votes = Counter()
    for row, col_index, candidates in date_cells:
        for scope in (row["source_file"], (row["source_file"], col_index)):
            net_votes[scope] += sum(candidates)
    for row, col_index, candidates in date_cells:
        margin = (
            net_votes[row["source_file"], col_index] or net_votes[row["source_file"]]
        )
        row["cells"][col_index] = (
            candidates[(max if margin > 0 else min)(candidates)] if candidates else None
        )
    return rows
