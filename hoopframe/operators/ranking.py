"""Skew-tolerant ranks, running totals and lookbacks within groups.

A plain window processes each group in a single task. These operators return the same results but still scale
when one group holds a large share of a table. Orderings are SQL sort terms such as ``pts DESC`` (nulls last)
or ``team NULLS LAST``, and must define a total order over the distinct rows of a group.

Operators that count group sizes first read their input more than once, so ``materialize`` joined or parsed input.
Alternatively, skip the count by passing ``sizes``: a DataFrame of the keys followed by each group's row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, expr

from hoopframe.operators.joins import broadcast_if_small, join_skewed
from hoopframe.session import GROUP_ROWS
from hoopframe.sources.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# For rank limits up to this threshold, Spark applies the per-group limit both before and after the shuffle.
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``."""
    if n > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        numbered = number_rows(df, keys, order_by, output_col)
    else:
        numbered = df.selectExpr(
            "*",
            f"row_number() OVER ({_window_spec_sql(keys, order_by)}) AS {output_col}",
        )
    return numbered.filter(f"{output_col} <= {int(n)}")


def top_n_overall(
    df: DataFrame, order_by: Sequence[str], n: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1, for a small ``n``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*map(_parse_sort_term, order_by)).limit(n)
    # The limit leaves a single partition, so row numbers within it are global.
    return top_rows.selectExpr(
        "*",
        f"row_number() OVER ({_window_spec_sql(['spark_partition_id()'], order_by)}) AS {output_col}",
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Number all rows of each group from 1, in an int column."""
    return with_running_total(df, keys, order_by, "1", output_col, sizes).withColumn(
        output_col, expr(f"int({output_col})")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_sql: str,
    output_col: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the running total of the non-null expression ``value_sql`` within each group, including the current row.

    Without keys, the whole table is treated as one large group.
    """
    if not keys:
        return _running_total_by_blocks(df, keys, order_by, value_sql, output_col)
    return dispatch_by_group_size(
        df,
        keys,
        small=lambda subset: subset.selectExpr(
            "*", f"{_running_sum_sql(keys, order_by, value_sql)} AS {output_col}"
        ),
        large=lambda subset: _running_total_by_blocks(
            subset, keys, order_by, value_sql, output_col
        ),
        sizes=sizes,
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Count the rows per group, then apply ``small`` to groups that fit in one task and ``large`` to the rest."""
    group_key_sql = f"struct({', '.join(keys)}) AS _group"
    sizes = (df.groupBy(*keys).count() if sizes is None else sizes).toDF(*keys, "_rows")
    hot_keys = materialize(
        sizes.filter(f"_rows > {GROUP_ROWS.value(df.sparkSession)}").selectExpr(
            group_key_sql
        )
    )
    if hot_keys.isEmpty():
        return small(df)
    hot_keys, keyed = broadcast_if_small(hot_keys), df.selectExpr("*", group_key_sql)
    small_groups, large_groups = (
        keyed.join(hot_keys, "_group", how).drop("_group") for how in ("anti", "semi")
    )
    return small(small_groups).unionByName(large(large_groups))


def _running_total_by_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Compute a distributed prefix sum: sort globally, sum within blocks of rows, and add each block's offset."""
    group_key_sql = f"struct({', '.join(keys) or 'true'}) AS _group"
    block_id_sql = f"monotonically_increasing_id() DIV {GROUP_ROWS.value(df.sparkSession)} AS _block"
    # Block IDs depend on sampled range partition boundaries, so materialize them before they are read twice.
    blocks = materialize(
        df.orderBy(*keys, *map(_parse_sort_term, order_by)).selectExpr(
            "*", group_key_sql, block_id_sql
        )
    )
    block_sums = blocks.groupBy("_group", "_block").agg(
        expr(f"sum({value_sql}) AS _sum")
    )
    block_offsets = block_sums.selectExpr(
        "_group",
        "_block",
        f"{_running_sum_sql(['_group'], ['_block'], '_sum')} - _sum AS _carried",
    )
    total_sql = f"_carried + {_running_sum_sql(['_block', '_group'], order_by, value_sql)} AS {output_col}"
    return blocks.join(block_offsets, ["_block", "_group"]).selectExpr(
        *df.columns, total_sql
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct non-null value's cumulative count (``at_most``) and its group's non-null count (``filled``).

    Equal values are aggregated before sorting. Join the result back to derive ranks or percentiles.
    """
    value_counts = materialize(
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(expr("count(*) AS ties"))
    )
    group_totals = value_counts.groupBy(*keys).agg(expr("sum(ties) AS filled"))
    return join_skewed(
        with_running_total(value_counts, keys, [value_col], "ties", "at_most").drop(
            "ties"
        ),
        group_totals,
        keys,
    )


def collect_preceding_items(
    timeline: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item_col: str,
    lookback: int,
    output_col: str,
) -> DataFrame:
    """For each row whose ``item_col`` is null, collect the last ``lookback`` non-null items before it, oldest first.

    In large groups, items are numbered and bucketed into overlapping pages of ``2 * lookback``, so each
    row needs to join only one page to get its full lookback window. Keys must not be null.
    """
    is_item_sql = f"int({item_col} IS NOT NULL)"
    passthrough_cols = timeline.drop(item_col).columns

    def collect_by_window(df: DataFrame) -> DataFrame:
        numbered = df.selectExpr(
            "*", f"{_running_sum_sql(keys, order_by, is_item_sql)} AS _seen"
        )
        preceding_sql = f"collect_list({item_col}) OVER ({_window_spec_sql(keys, ['_seen'])} RANGE {lookback - 1} PRECEDING) AS {output_col}"
        return (
            numbered.selectExpr("*", preceding_sql)
            .filter(f"{item_col} IS NULL")
            .selectExpr(*passthrough_cols, output_col)
        )

    def collect_by_pages(df: DataFrame) -> DataFrame:
        numbered = materialize(
            _running_total_by_blocks(df, keys, order_by, is_item_sql, "_seen")
        )
        page_sql = f"_seen DIV {lookback}"
        pages = (
            numbered.filter(f"{item_col} IS NOT NULL")
            .selectExpr(
                *keys,
                "_seen",
                item_col,
                f"explode(array({page_sql}, {page_sql} + 1)) AS _page",
            )
            .groupBy(*keys, "_page")
            .agg(
                expr(
                    f"sort_array(collect_list(struct(_seen AS seen, {item_col} AS item))) AS _entries"
                )
            )
        )
        query_rows = numbered.filter(f"{item_col} IS NULL").selectExpr(
            "*", f"{page_sql} AS _page"
        )
        preceding_sql = f"filter(_entries, entry -> entry.seen BETWEEN _seen - {lookback - 1} AND _seen).item"
        joined = join_skewed(query_rows, pages, [*keys, "_page"], "left")
        return joined.selectExpr(
            *passthrough_cols, f"coalesce({preceding_sql}, array()) AS {output_col}"
        )

    return dispatch_by_group_size(timeline, keys, collect_by_window, collect_by_pages)


def _running_sum_sql(
    keys: Sequence[str], order_by: Sequence[str], value_sql: str
) -> str:
    return f"sum({value_sql}) OVER ({_window_spec_sql(keys, order_by)} ROWS UNBOUNDED PRECEDING)"


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"


def _parse_sort_term(term: str) -> Column:
    column, _, direction = term.partition(" ")
    return {"": asc, "NULLS LAST": asc_nulls_last, "DESC": desc}[direction](column)
