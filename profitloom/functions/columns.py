"""Helpers for building aliased aggregate columns and selecting report columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from profitloom.functions.numbers import total, with_excess


def alias_expressions(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword, e.g. `alias_expressions(orders="count(*)")`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name."""
    return alias_expressions(**{column: f"sum({column})" for column in columns})


def totals(*columns: str) -> list[Column]:
    """Sum each monetary column as `AMOUNT_TYPE`, keeping its name."""
    return alias_expressions(**{column: total(column) for column in columns})


def select_report_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (default: all), casting decimals to double and adding in any `_excess`."""
    decimal_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    excess_cols = {f"{name}_excess" for name in decimal_cols} & set(df.columns)

    def to_report_expr(name: str) -> str:
        if f"{name}_excess" in excess_cols:
            return f"{with_excess(name)} AS {name}"
        return f"double({name}) AS {name}" if name in decimal_cols else name

    return df.selectExpr(
        *(to_report_expr(c) for c in columns or df.columns if c not in excess_cols)
    )
