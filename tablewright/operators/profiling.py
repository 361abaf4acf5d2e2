"""Data profiling: missing values, distributions, outliers and row loss between stages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_and,
    bit_count,
    coalesce,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from tablewright.functions.logic import flag, label_by_priority, alias_columns, quoted
from tablewright.operators.joins import join_group_columns
from tablewright.operators.quantiles import QUARTILES, exact_quantiles
from tablewright.operators.reshape import melt, unpivot_by_entity, union_all
from tablewright.runtime import materialize_table

IQR_MULTIPLIER = 1.5


def summary_stats(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    levels: Mapping[str, float] | None = None,
) -> DataFrame:
    """Summarise a numeric column per group; undefined statistics are null. `df` is read twice.

    Returns `n_null` and, over the non-null values, `n_values`, `n_distinct`, `min`, `max`, `mean`, the sample
    `variance` and `std`, and the exact quantiles named in `levels` (`median` by default).
    """
    moments_df = df.groupBy(*by).agg(
        count_if(F.col(col).isNull()).alias("n_null"),
        count(col).alias("n_values"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
        avg(col).alias("mean"),
        var_samp(col).alias("variance"),
    )
    quantiles_df = exact_quantiles(
        df, col, levels or {"median": 0.5}, by, n_distinct=count("*")
    )
    stats_df = join_group_columns(moments_df, quantiles_df, by, "left")
    return stats_df.withColumns(
        {"std": sqrt("variance"), "n_distinct": zeroifnull("n_distinct")}
    )


def null_profile(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), field_col: str = "field"
) -> DataFrame:
    """Compute `n_rows`, `n_missing` (null or NaN) and `n_zero` per group and numeric column in one pass."""
    counts = {}
    for i, col in enumerate(map(quoted, cols)):
        counts[f"_missing_{i}"] = F.expr(f"count_if({col} IS NULL OR isnan({col}))")
        counts[f"_zero_{i}"] = F.expr(f"count_if({col} = 0)")
    wide_df = df.groupBy(*by).agg(count("*").alias("n_rows"), *alias_columns(counts))
    fields = {
        col: {"n_missing": f"_missing_{i}", "n_zero": f"_zero_{i}"}
        for i, col in enumerate(cols)
    }
    return unpivot_by_entity(wide_df, field_col, fields, [*by, "n_rows"])


def null_patterns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Group the columns that are null on exactly the same rows.

    Returns one row per `field` that contains nulls, with `n_null`, `group_leader` (the group's first name in sort
    order), `group_size`, and `n_all_null` (the number of rows in which all reported fields are null).

    Each row is first encoded as a bitmask of its null columns. ANDing the masks in which a column is null gives
    the columns that are null whenever it is. Two columns share that set if and only if they are in the same group.
    """
    chunks = {
        f"_mask_{start // 63}": cols[start : start + 63]
        for start in range(0, len(cols), 63)
    }
    masks = {
        mask: F.expr(
            " + ".join(
                f"if({quoted(col)} IS NULL, {1 << bit}L, 0L)"
                for bit, col in enumerate(chunk)
            )
        )
        for mask, chunk in chunks.items()
    }
    patterns_df = df.groupBy(*alias_columns(masks)).agg(count("*").alias("_rows"))
    patterns_df = patterns_df.withColumn(
        "_width", sum(bit_count(mask) for mask in chunks)
    )
    bits = {
        c: {"_null": F.expr(f"getbit({mask}, {bit}) = 1")}
        for mask in chunks
        for bit, c in enumerate(chunks[mask])
    }
    fields_df = (
        unpivot_by_entity(patterns_df, "field", bits, patterns_df.columns)
        .filter("_null")
        .groupBy("field")
        .agg(
            F.sum("_rows").alias("n_null"),
            array(*[bit_and(mask) for mask in chunks]).alias("_companions"),
            F.max(struct("_width", "_rows")).alias("_widest"),
        )
    )
    group_window = Window.partitionBy("_companions")
    global_window = Window.partitionBy()
    all_fields_null = F.col("_widest._width") == count("*").over(global_window)
    return fields_df.select(
        "field",
        "n_null",
        F.min("field").over(group_window).alias("group_leader"),
        count("*").over(group_window).cast("int").alias("group_size"),
        when(all_fields_null, F.col("_widest._rows")).otherwise(0).alias("n_all_null"),
    )


def distinct_profile(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_values`, exact `n_distinct` and case-insensitive `n_distinct_folded` per group and column."""
    long_df = melt(
        df.select(*by, *[F.col(quoted(c)).cast("string") for c in cols]), by, cols
    )
    counts_df = long_df.groupBy(*by, "field", "value").agg(
        count("value").alias("n_values")
    )
    lowercase_counts_df = counts_df.groupBy(
        *by, "field", lower("value").alias("_folded")
    ).agg(F.sum("n_values").alias("n_values"), count("value").alias("n_distinct"))
    return lowercase_counts_df.groupBy(*by, "field").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_distinct").alias("n_distinct"),
        count("_folded").alias("n_distinct_folded"),
    )


def find_uninformative_columns(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """Map all-null columns to `empty` and single-valued columns to `constant`, in one pass."""
    varies = df.selectExpr(
        *[f"min({quoted(col)}) <> max({quoted(col)})" for col in cols]
    ).first()
    return {
        col: "empty" if differs is None else "constant"
        for col, differs in zip(cols, varies)
        if not differs
    }


def magnitude_bucket(
    value: Column, limits: Sequence[int] = (100, 1_000, 10_000)
) -> Column:
    """Label a value `to_<limit>` for the first limit it does not exceed, otherwise `above`. Nulls stay null."""
    return label_by_priority(
        {f"to_{limit}": value <= limit for limit in limits}
        | {"above": value.isNotNull()}
    )


def histogram(
    df: DataFrame, col: str, bins: int | Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Count the non-null values per bin, including empty bins. Returns `bin`, `lower_edge`, `upper_edge`, `n_rows`.

    `bins` is a number of equal-width bins over each group's range, or an ascending list of edges. The last bin
    includes its upper edge, and a constant group has a single equal-width bin. Values outside the edges are counted
    in an underflow bin (numbered -1) or an overflow bin, each added only when needed and with a null outer edge.
    """
    value = F.col(col)
    low = F.col("_low")
    high = F.col("_high")
    bin_index = F.col("bin")
    values_df = df.filter(value.isNotNull()).select(*by, col)
    ranges_df = materialize_table(
        values_df.groupBy(*by).agg(F.min(col).alias("_low"), F.max(col).alias("_high"))
    )
    if isinstance(bins, int):
        first_bin = lit(0)
        last_bin = when(low < high, bins - 1).when(low == high, 0)
        assigned_bin = least(
            floor(try_divide(bins * (value - low), high - low)), last_bin
        )
        binned_df = join_group_columns(values_df, ranges_df, by).withColumn(
            "bin", assigned_bin.cast("int")
        )
        edges = [low + (bin_index + offset) * (high - low) / bins for offset in (0, 1)]
    else:
        first_bin = -flag(low < bins[0])
        last_bin = len(bins) - 2 + flag(high > bins[-1])
        binned_df = values_df.withColumn(
            "bin",
            sum(flag(value >= edge) for edge in bins[:-1]) + flag(value > bins[-1]) - 1,
        )
        edges = [
            get(lit([float(edge) for edge in bins]), bin_index + offset)
            for offset in (0, 1)
        ]
    all_bins_df = ranges_df.withColumn("bin", explode(sequence(first_bin, last_bin)))
    counts_df = binned_df.groupBy(*by, "bin").agg(count("*").alias("n_rows"))
    return join_group_columns(all_bins_df, counts_df, [*by, "bin"], "left").select(
        *by,
        "bin",
        edges[0].alias("lower_edge"),
        edges[1].alias("upper_edge"),
        zeroifnull("n_rows").alias("n_rows"),
    )


def iqr_fences(multiplier: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return `lower_fence` and `upper_fence`, `multiplier` interquartile ranges beyond the columns `q1` and `q3`."""
    margin = multiplier * (F.col("q3") - F.col("q1"))
    return {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}


def is_outside_fences(
    col: str, inclusive: bool = False, tolerance: float = 0.0
) -> Column:
    """Check whether a value lies outside the fences by more than `tolerance`.

    If `inclusive`, values within `tolerance` of a fence also count as outside.
    """
    excess = greatest(
        F.col("lower_fence") - F.col(col), F.col(col) - F.col("upper_fence")
    )
    return excess >= -tolerance if inclusive else excess > tolerance


def flag_outliers(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    deviations: float = 3.0,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return the rows where `col` is not null, with their group's `q1` and `q3` and two outlier flags.

    `iqr_outlier` flags values outside the IQR fences, and `z_outlier` values more than `deviations` sample standard
    deviations from the mean. In both cases the bound must be exceeded by more than `tolerance`.
    """
    stats_df = summary_stats(df, col, by, QUARTILES).select(
        *by, *QUARTILES, "mean", "std", *alias_columns(iqr_fences())
    )
    is_z_outlier = (
        F.abs(F.col(col) - F.col("mean")) - deviations * F.col("std") > tolerance
    )
    return join_group_columns(
        df.filter(F.col(col).isNotNull()), materialize_table(stats_df), by
    ).select(
        *df.columns,
        *QUARTILES,
        is_outside_fences(col, tolerance=tolerance).alias("iqr_outlier"),
        coalesce(is_z_outlier, lit(False)).alias("z_outlier"),
    )


def activity_profile(df: DataFrame, key: str, thresholds: Sequence[int]) -> DataFrame:
    """Summarise the number of events per key in one row: min, max, mean, median and `at_least_<n>` key counts."""
    n_events, n_keys = F.col("_events"), F.col("n")
    threshold_aggs = {
        f"at_least_{n}": zeroifnull(F.sum(when(n_events >= n, n_keys)))
        for n in thresholds
    }
    summary_aggs = {
        "n_keys": zeroifnull(F.sum(n_keys)),
        "min_events": F.min(n_events),
        "max_events": F.max(n_events),
        "mean_events": F.sum(n_events * n_keys) / F.sum(n_keys),
    }
    event_counts_df = df.groupBy(key).agg(count("*").alias("_events"))
    profile_df = exact_quantiles(
        event_counts_df,
        "_events",
        {"median_events": 0.5},
        **summary_aggs,
        **threshold_aggs,
    )
    return profile_df.select(*summary_aggs, "median_events", *threshold_aggs)


def find_mismatched_totals(
    df: DataFrame,
    id_cols: Sequence[str],
    expected: Mapping[str, Column],
    tolerance: float,
) -> DataFrame:
    """Find published totals that differ from their expected values by more than `tolerance`.

    `expected` maps each total column to an expression that recomputes it from its components. Returns the ID
    columns, `measure`, `published`, `expected` and `difference`.
    """
    checks = {
        total_col: {"published": total_col, "expected": expr}
        for total_col, expr in expected.items()
    }
    long_df = unpivot_by_entity(df, "measure", checks, id_cols)
    return long_df.withColumn(
        "difference", F.col("published") - F.col("expected")
    ).filter(F.abs("difference") > tolerance)


def count_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of every table in a single job, returning one row with a column per table."""
    tagged_df = union_all(
        *[df.select(lit(name).alias("_stage")) for name, df in stages.items()]
    )
    return tagged_df.agg(
        *[count_if(F.col("_stage") == name).alias(name) for name in stages]
    )


def row_count_funnel(
    stages: Mapping[str, DataFrame], steps: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute `rows_before`, `rows_after` and `loss_rate` for each step, given as (input, output) stage names."""
    step_cols = {
        step: {"rows_before": before, "rows_after": after}
        for step, (before, after) in steps.items()
    }
    funnel_df = unpivot_by_entity(count_rows(stages), "stage", step_cols, [])
    return funnel_df.withColumn(
        "loss_rate", 1 - try_divide("rows_after", "rows_before")
    )
