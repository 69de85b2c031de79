"""Parse and sum monetary amounts. Decimals keep sums independent of partitioning."""

from duebook.layout import AMOUNT_TYPE, TOTAL_TYPE

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Values such as 0e99 and 1e-99999999 round to 0.00, but casting them fails or takes minutes.
_ZERO_OR_UNDERFLOW_PATTERN = r"^(?:[+-]?[0.]++[eE].*|[^eE]++[eE]-0*+[0-9]{4,})"


def parsed_amount(text: str, kind: str = AMOUNT_TYPE) -> str:
    """Parse a decimal that may contain commas and ``$``; null on invalid input or overflow.

    Rounds half away from zero.
    """
    stripped = f"replace(replace({text}, ','), '$')"
    numeric_text = (
        rf"regexp_extract({stripped}, r'(?U)^\s*+({_NUMBER_PATTERN})\s*+\z', 1)"
    )
    return f"try_cast(regexp_replace({numeric_text}, r'{_ZERO_OR_UNDERFLOW_PATTERN}', '0') AS {kind})"


def round_to_cents(amount: str) -> str:
    """Round a decimal to cents, with ties rounded away from zero."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def total(amount: str) -> str:
    """Sum an amount over a group, ignoring nulls; null if there are no non-null values."""
    return round_to_cents(f"sum({amount})")
