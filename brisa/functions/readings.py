"""Column expressions for sensor readings and poll item arrays."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr, reverse, size, when


def valid_reading(parameter: str) -> Column:
    """Return the stored reading, replacing negative sensor fault codes with null."""
    value = col(parameter)
    return when(value >= 0, value)


def valid_humidity() -> Column:
    """Return the stored humidity if it is between 0 and 100 percent, otherwise null."""
    value = col("humidity")
    return when(value.between(0, 100), value)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def last_index_of(values: Column, target: Column) -> Column:
    """Return the last zero-based index of ``target`` in an array, or the array's size if it is not found."""
    return size(values) - array_position(reverse(values), target)


def parameter_columns(names: Iterable[str]) -> list[Column]:
    """Pivot a parsed poll within its row, taking the last value for each name even if it is null.

    Names are interpolated into SQL without escaping, so they must be plain identifiers.
    """
    return [
        expr(
            f"get(values_backwards, int(array_position(names_backwards, '{name}')) - 1) AS `{name}`"
        )
        for name in names
    ]
