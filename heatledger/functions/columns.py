"""Small helpers for building projections.

Throughout the library, an expression can be a Column or a SQL string, including a
plain column name. A SQL string takes one call to the JVM, whereas a Column takes
several per operator, which adds up in jobs that plan many queries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert an expression to a Column."""
    return expr(expression) if isinstance(expression, str) else expression


def alias_expressions(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword, for ``select``, ``groupBy`` and ``agg``."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, **expressions: Expression) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: as_column(expression) for name, expression in expressions.items()}
    )


def with_columns_no_inline(rows: DataFrame, **expressions: Expression) -> DataFrame:
    """Like :func:`with_columns`, but avoid re-evaluating expensive expressions.

    Catalyst inlines a projected expression into every filter that references it.
    It never pushes such a filter below a generator, so the columns are produced by
    a generator that emits exactly one row per input row.
    """
    passthrough_cols = [name for name in rows.columns if name not in expressions]
    return rows.select(
        *passthrough_cols, inline(array(struct(*alias_expressions(**expressions))))
    )
