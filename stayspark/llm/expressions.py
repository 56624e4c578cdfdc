"""Column expression helpers for processing whole texts with Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it.

    The optimizer inlines a plain column into a lambda, where it is recomputed for every element.
    """
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def scan_block(block: Column, initial_sum: Column) -> Column:
        sums = aggregate(
            block,
            array(initial_sum),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )
        return F.slice(sums, 2, size(block))

    def split_into_blocks(values: Column) -> Column:
        width = ceil(sqrt(size(values))).cast("int")
        return transform(
            index_range(width), lambda i: F.slice(values, i * width + 1, width)
        )

    def scan_all_blocks(blocks: Column) -> Column:
        return let(
            transform(blocks, array_sum),
            lambda block_sums: transform(
                blocks,
                lambda block, i: scan_block(
                    block, array_sum(F.slice(block_sums, 1, i))
                ),
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), scan_all_blocks))
