"""Skew-resistant running measures over ordered groups of any size.

A plain window sorts each group in one task, which fails for a house account or a placeholder guest
that owns a third of a table, and for global row numbering. ``with_running_measures`` returns the
same results without that limit:

1. Rows sampled by ``hot_keys.draw`` serve as slice boundaries. A group gets boundaries in
   proportion to its size, so most get none and a hot key is split into many slices.
2. The window runs within each slice. This is the only shuffle of the whole input.
3. The slices of split groups are aggregated, and each slice's results are combined with the prefix
   aggregate of the preceding slices.

The boundaries and prefix aggregates are broadcast. The sample size bounds both.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stayspark.operators import hot_keys
from stayspark.operators.joins import lookup


@dataclass(frozen=True)
class RunningMeasure:
    """A window measure that can be computed per slice and then merged."""

    within: Callable[
        [WindowSpec], Column
    ]  # window expression over the current slice only
    summary: Column  # partial aggregate of a whole slice
    across: Callable[
        [str], Column
    ]  # aggregate of the summaries of all preceding slices
    combine: Callable[
        [Column, Column], Column
    ]  # merges the ``within`` and ``across`` results


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def _add(own: Column, earlier: Column) -> Column:
    return own + zeroifnull(earlier)


def running_row_number() -> RunningMeasure:
    """Return the 1-based row number within the group."""
    return RunningMeasure(row_number().over, count("*"), F.sum, _add)


def total(column: str) -> RunningMeasure:
    """Return the cumulative sum through the current row. The column must not contain nulls."""
    return RunningMeasure(
        lambda window: F.sum(column).over(_cumulative_frame(window, 0)),
        F.sum(column),
        F.sum,
        _add,
    )


def running_lag(column: str) -> RunningMeasure:
    """Return the previous row's value, or null for the first row of a group."""
    value_struct = struct(col(column).alias("value"))
    return RunningMeasure(
        lag(value_struct).over,
        max_by(value_struct, "_place"),
        _last_non_null,
        lambda own, earlier: coalesce(own, earlier)["value"],
    )


def latest(column: str) -> RunningMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningMeasure(
        lambda window: _last_non_null(column).over(_cumulative_frame(window, 0)),
        max_by(column, when(isnotnull(column), col("_place"))),
        _last_non_null,
        coalesce,
    )


def preceding_max(column: str) -> RunningMeasure:
    """Return the maximum over all preceding rows, excluding the current row."""
    return RunningMeasure(
        lambda window: F.max(column).over(_cumulative_frame(window, -1)),
        F.max(column),
        F.max,
        greatest,
    )


def with_running_measures(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    parents: DataFrame | None = None,
    row_count: int | None = None,
    **measures: RunningMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group in ascending order, nulls first.

    ``order_by`` must be unique within a group, except for exact duplicate rows. If ``group_by`` is
    empty, the whole input is one group. The input is scanned three times, so materialize it first
    if it is expensive to compute. Passing its ``row_count`` gives more evenly sized slices.

    ``parents``, with at most one row per group, is inner-joined to the result. Each parent is
    replicated across its group's slices, so the join reuses the window's balanced partitioning.
    """
    sort_key_df = df.withColumn("_place", struct(*order_by))
    sample_df = hot_keys.draw(sort_key_df.select(*group_by, "_place"), row_count)
    boundaries = sample_df.groupBy(*group_by).agg(
        sort_array(collect_list("_place")).alias("_cuts")
    )
    sliced_df = _with_slice_index(
        _with_slice_boundaries(sort_key_df, boundaries, group_by)
    )

    slice_key = [*group_by, "_slice"]
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    window_exprs = (
        measure.within(slice_window).alias(name) for name, measure in measures.items()
    )
    partial_df = sliced_df.select(*df.columns, "_slice", *window_exprs)
    if parents is not None:
        slice_indices = explode(sequence(lit(0), zeroifnull(array_size("_cuts"))))
        replicated_parents = (
            _with_slice_boundaries(parents, boundaries, group_by)
            .withColumn("_slice", slice_indices)
            .drop("_cuts")
        )
        partial_df = partial_df.join(replicated_parents, slice_key)

    prefixes = broadcast(_compute_slice_prefixes(sliced_df, group_by, measures))
    final_columns = {
        name: measure.combine(col(name), col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        lookup(partial_df, prefixes, slice_key)
        .withColumns(final_columns)
        .drop("_slice", "_carried")
    )


def _with_slice_boundaries(
    df: DataFrame, boundaries: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    if group_by:
        return lookup(df, broadcast(boundaries), group_by)
    return df.withColumn("_cuts", boundaries.scalar())


def _with_slice_index(df: DataFrame) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, using binary search.

    The search is unrolled into projections, because generated code reads the array in place while
    a higher-order function would have it copied into every row.
    """
    df = df.withColumn("_slice", lit(0))
    for power in reversed(
        range(hot_keys.get_sample_size(df.sparkSession).bit_length())
    ):
        step = 2**power
        next_index_sql = (
            f"_slice + IF(get(_cuts, _slice + {step - 1}) <= _place, {step}, 0)"
        )
        df = df.withColumn("_slice", expr(next_index_sql))
    return df


def _compute_slice_prefixes(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, RunningMeasure],
) -> DataFrame:
    """Compute each slice's prefix aggregate for split groups: at most two rows per boundary."""
    preceding_slices = _cumulative_frame(
        Window.partitionBy(*group_by).orderBy("_slice"), -1
    )
    prefix_exprs = (
        measure.across(name).over(preceding_slices).alias(name)
        for name, measure in measures.items()
    )
    return (
        sliced_df.filter("_cuts IS NOT NULL")
        .groupBy(*group_by, "_slice")
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .select(*group_by, "_slice", struct(*prefix_exprs).alias("_carried"))
    )
