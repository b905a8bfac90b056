"""Small helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    lit,
    transform,
    when,
)


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression in every branch and for every array element that
    references it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters reuse instead of recomputing."""
    return explode(array(value))


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Unlike array_compact, array_remove is compiled by codegen together with the conditions.
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(lit(""), *names), "")
