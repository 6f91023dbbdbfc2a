"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, greatest, lit, size, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if it is used in a higher-order function."""
    return transform(array(value), func)[0]


def adjacent_pairs(array_col: str) -> Column:
    """Return each pair of consecutive array elements as a struct of `left` and `right`."""
    num_pairs = greatest(size(array_col) - 1, lit(0))
    return arrays_zip(
        F.slice(array_col, 1, num_pairs).alias("left"),
        F.slice(array_col, 2, num_pairs).alias("right"),
    )
