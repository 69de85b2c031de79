"""Helpers for quoting and building Spark SQL expressions."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | datetime.date) -> str:
    """Format a string or date as a SQL literal."""
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_list(values: Iterable[str]) -> str:
    """Format strings as comma-separated literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def struct_of(expressions: Iterable[str]) -> str:
    """Return a struct of the expressions. Structs sort field by field, with nulls first."""
    return f"struct({', '.join(expressions)})"


def stack_rows(rows: Sequence[str]) -> str:
    """Build a ``stack`` expression that emits one row per comma-separated list of values."""
    return f"stack({len(rows)}, {', '.join(rows)})"


def first_non_null(expressions: Iterable[str]) -> str:
    """Coalesce the expressions; return a string-typed null if there are none."""
    return f"coalesce({', '.join(expressions) or 'CAST(NULL AS STRING)'})"


def matching_labels(conditions: dict[str, str]) -> str:
    """Return an array of the labels whose conditions are true, in input order."""
    labels = (
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(labels)}))"


def with_bindings(result: str, **bindings: str) -> str:
    """Bind named subexpressions for use in ``result``, so that each is evaluated once.

    Inside a higher-order function, Spark would otherwise re-evaluate them at every reference.
    """
    for name, expression in reversed(bindings.items()):
        result = f"transform(array({expression}), {name} -> {result})[0]"
    return result


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
