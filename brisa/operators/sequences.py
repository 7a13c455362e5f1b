"""Order-dependent operators for skewed groups that may be too large for one task.

A window partitioned by station sends all polls of a high-volume station to one task. These operators
work on *slices*, contiguous ranges of each group's sort order. They process the slices in parallel,
then propagate only the per-slice summaries across the group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from brisa.operators.shapes import sort_with_salt, repartition_by_salted_range
from brisa.runtime import checkpoint_df

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"

# An aggregate that can be reapplied to its own partial results, such as sum or max.
AggregateFunction = Callable[[str], Column]


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into slices of similar size. Checkpointing keeps the sampled boundaries stable."""
    return checkpoint_df(
        repartition_by_salted_range(df, [*keys, *order_by]).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slice_summaries(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its slice's single summary row, using null-safe equality on the join keys."""
    right_keys = {name: f"_its_{name}" for name in (*keys, SLICE_COLUMN)}
    join_conditions = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    return df.join(summary_df.withColumnsRenamed(right_keys), join_conditions).drop(
        *right_keys.values()
    )


def _with_slice_totals(
    sliced_df: DataFrame, keys: Sequence[str], weight: Column, *extra_aggs: Column
) -> DataFrame:
    """Add the group's ``total`` weight, the weight of preceding slices (``_before``) and per-slice ``extra_aggs``."""
    summary_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(weight).alias("total"), *extra_aggs)
        .withColumns(
            {
                "_before": coalesce(
                    F.sum("total").over(_preceding_slices_window(keys)), lit(0)
                ),
                "total": F.sum("total").over(Window.partitionBy(*keys)),
            }
        )
    )
    return _join_slice_summaries(sliced_df, summary_df, keys)


def add_row_number_from_position(
    sliced_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Like :func:`numbered`, for rows whose ``POSITION_COLUMN`` is already consecutive within each slice."""
    totals_df = _with_slice_totals(
        sliced_df, keys, lit(1), F.min(POSITION_COLUMN).alias("_start")
    )
    row_number = col("_before") + col(POSITION_COLUMN) - col("_start") + 1
    return totals_df.withColumn(output_col, row_number).drop(
        "_before", "_start", POSITION_COLUMN, SLICE_COLUMN
    )


def numbered(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col`` and the group's row count as ``total``."""
    position_cols = {
        SLICE_COLUMN: spark_partition_id(),
        POSITION_COLUMN: monotonically_increasing_id(),
    }
    return add_row_number_from_position(
        checkpoint_df(
            sort_with_salt(df, [*keys, *order_by]).withColumns(position_cols)
        ),
        keys,
        output_col,
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's inclusive running sum of ``weight_col`` as ``output_col`` and its overall sum as ``total``."""
    totals_df = _with_slice_totals(
        assign_slices(df, keys, order_by), keys, col(weight_col)
    )
    running_total = col("_before") + F.sum(weight_col).over(
        _cumulative_window(keys, order_by)
    )
    return totals_df.withColumn(output_col, running_total).drop("_before", SLICE_COLUMN)


def forward_fill(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in its group, if any."""
    non_null_sort_key = when(col(column).isNotNull(), struct(*order_by))
    summary_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(max_by(column, non_null_sort_key).alias("_last"))
        .select(
            *keys,
            SLICE_COLUMN,
            last("_last", ignorenulls=True)
            .over(_preceding_slices_window(keys))
            .alias("_carried"),
        )
    )
    filled_value = coalesce(
        last(column, ignorenulls=True).over(_cumulative_window(keys, order_by)),
        "_carried",
    )
    return (
        _join_slice_summaries(sliced_df, summary_df, keys)
        .withColumn(column, filled_value)
        .drop("_carried")
    )


def _merge_adjacent_runs(
    runs_df: DataFrame,
    partition_by: Sequence[str],
    can_merge: Column,
    aggregations: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Merge each run into the previous run of its group if ``can_merge`` is true and their states match."""
    window = Window.partitionBy(*partition_by).orderBy("first")
    is_continuation = can_merge & col("state").eqNullSafe(lag("state").over(window))
    flagged_df = runs_df.withColumns(
        {
            "_place": F.row_number().over(window),
            "_starts": (~is_continuation).cast("int"),
            "next": coalesce("next", lead("first").over(window)),
        }
    )
    run_id = F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        flagged_df.withColumn("_run", run_id)
        .groupBy(*partition_by, "_run")
        .agg(
            *(min_by(name, "_place").alias(name) for name in ("state", "first")),
            *(max_by(name, "_place").alias(name) for name in ("last", "next")),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
    )


def find_consecutive_runs(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    **aggregations: AggregateFunction,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``state_cols`` (gaps and islands).

    ``order_by`` must be unique within a group. The output contains the keys; a ``state`` struct; the
    structs ``first``, ``last`` and ``next`` with the sort keys of the run's first row, its last row and
    the following row; and each column named in ``aggregations``, aggregated over the run.
    """
    sort_key = struct(*order_by)
    single_row_runs_df = sliced_df.select(
        *keys,
        SLICE_COLUMN,
        struct(*state_cols).alias("state"),
        sort_key.alias("first"),
        sort_key.alias("last"),
        when(lit(False), sort_key).alias("next"),
        *aggregations,
    )
    slice_runs_df = _merge_adjacent_runs(
        single_row_runs_df, [*keys, SLICE_COLUMN], lit(True), aggregations
    )

    # Only a slice's first and last runs can cross a slice boundary, so only they go to a single task per group.
    is_first_run = col("_run") == 1
    is_last_run = col("next").isNull()
    regrouped_df = slice_runs_df.withColumns(
        {
            "_opens_slice": is_first_run,
            SLICE_COLUMN: when(~is_first_run & ~is_last_run, col(SLICE_COLUMN)),
        }
    )
    merged_df = _merge_adjacent_runs(
        regrouped_df, [*keys, SLICE_COLUMN], col("_opens_slice"), aggregations
    )
    return merged_df.drop(SLICE_COLUMN, "_run")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with their rank ranges, for computing exact medians.

    Each value spans the 1-based ranks ``first_place`` to ``last_place`` out of ``total``.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative_df = add_running_total(
        counts_df, keys, [value_col], "_copies", "last_place"
    )
    first_rank = col("last_place") - col("_copies") + 1
    return cumulative_df.select(
        *keys, value_col, first_rank.alias("first_place"), "last_place", "total"
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of :func:`rank_distinct_values` to the value at ``rank``, or null if there is none."""
    return F.max(
        when(rank.between(col("first_place"), col("last_place")), col(value_col))
    )
