"""Salt groups of any size into buckets (slices) and bucket pairs (tiles) that fit in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tablewright.runtime import repartition_for_fan_out, materialize_table


def salt_bucket_count(row_weight: Column) -> Column:
    """Return the number of salt buckets a group needs. `row_weight` is the fraction of a bucket that a row fills."""
    return ceil(F.sum(row_weight)).cast("int")


def salt_bucket_id(id_col: str, bucket_count_col: str) -> Column:
    """Return a row's salt bucket. It is hash-based, so it is stable across task retries."""
    return pmod(xxhash64(id_col, bucket_count_col), col(bucket_count_col)).cast("int")


def compute_salt_counts(
    probes: DataFrame, targets: DataFrame, key: str, row_weight: Column
) -> DataFrame:
    """Compute the salt bucket counts `probe_slices` and `target_slices` for each key present on both sides."""
    weights = probes.select(
        key, row_weight.alias("probe"), lit(0.0).alias("target")
    ).union(targets.select(key, lit(0.0), row_weight))
    count_exprs = [
        salt_bucket_count(col(side)).alias(f"{side}_slices")
        for side in ("probe", "target")
    ]
    return materialize_table(
        weights.groupBy(key)
        .agg(*count_exprs)
        .where("probe_slices > 0 AND target_slices > 0")
    )


def cogroup_tiles(
    probes: DataFrame, targets: DataFrame, salt_counts: DataFrame, key: str, id_col: str
) -> PandasCogroupedOps:
    """Cogroup both sides into tiles of bounded size, so each probe-target pair of a key appears exactly once.

    `salt_counts` comes from `compute_salt_counts`, and `id_col` is hashed to assign rows to salt buckets.
    """

    def salt_and_group(df: DataFrame, side: str, other_side: str):
        salted = df.join(salt_counts, key).select(
            *df.columns,
            salt_bucket_id(id_col, f"{side}_slices").alias(f"{side}_slice"),
            explode(sequence(lit(0), col(f"{other_side}_slices") - 1)).alias(
                f"{other_side}_slice"
            ),
        )
        tile_keys = (key, "probe_slice", "target_slice")
        return repartition_for_fan_out(
            salted.toDF(*salted.columns), *tile_keys
        ).groupBy(*tile_keys)

    return salt_and_group(probes, "probe", "target").cogroup(
        salt_and_group(targets, "target", "probe")
    )
