"""Column-level transformations, built as Spark SQL expression strings.

Each function takes SQL expressions, usually column names, and returns an expression for use in
``selectExpr``, ``where``, ``expr`` or a SQL statement. Cleaning applies a dozen steps to each of
about fifty columns; composing them as strings takes one JVM call per column, whereas
``Column`` objects would take hundreds.
"""
