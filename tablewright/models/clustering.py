"""K-means clustering."""

from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, avg, expr

from tablewright.functions.logic import quoted
from tablewright.functions.numbers import to_sql_double
from tablewright.models.training_rows import feature_array, build_weighted_examples
from tablewright.runtime import create_local_df, map_concurrently, materialize
from tablewright.sources.sinks import write_table

Centres = list[list[float]]

MAX_SINGLE_TASK_POINTS = 50_000

_SCHEMA = "cluster int, centre array<double>"


def _mean(df: DataFrame, cols: Sequence[str]) -> Centres:
    return [list(df.agg(*[avg(quoted(col)) for col in cols]).first())]


def fit_centres(
    df: DataFrame,
    cols: Sequence[str],
    k_values: Iterable[int],
    seed: int = 42,
    tolerance: float = 1e-4,
) -> dict[int, Centres]:
    """Fit k-means concurrently for each `k` and return at most `k` sorted centres per fit.

    A fit converges when no centre moves by more than `tolerance`. Returns an empty dict if `df` is empty.
    """
    points = build_weighted_examples(
        df, feature_array(cols), rows_for_one=MAX_SINGLE_TASK_POINTS
    )
    if points is None:
        return {}
    points = materialize(points)

    def fit(k: int) -> tuple[int, Centres]:
        if k == 1:
            return k, _mean(df, cols)
        kmeans = KMeans(
            k=k, weightCol="weight", initSteps=3, maxIter=300, tol=tolerance, seed=seed
        )
        return k, sorted(
            centre.tolist() for centre in kmeans.fit(points).clusterCenters()
        )

    return dict(map_concurrently(df.sparkSession, fit, k_values))


def _squared_distances(cols: Sequence[str], centres: Centres) -> Column:
    diffs_by_centre = [
        [f"({quoted(col)} - {to_sql_double(x)})" for col, x in zip(cols, centre)]
        for centre in centres
    ]
    distances = [
        " + ".join(f"{diff} * {diff}" for diff in diffs) for diffs in diffs_by_centre
    ]
    return expr(f"CAST(array({', '.join(distances)}) AS array<double>)")


def nearest_centre(cols: Sequence[str], centres: Centres) -> Column:
    """Return the zero-based index of the nearest centre. Ties go to the lowest index."""
    distances = _squared_distances(cols, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def kmeans_elbow(
    df: DataFrame, cols: Sequence[str], k_values: Iterable[int], seed: int = 42
) -> DataFrame:
    """Return `n_points`, `centres` and `inertia` (the sum of squared distances to the nearest centre) for each `k`."""
    n_points = df.count()
    centres_by_k = fit_centres(df, cols, k_values, seed)
    inertia_aggs = [
        F.sum(array_min(_squared_distances(cols, centres)))
        for centres in centres_by_k.values()
    ]
    inertias = df.agg(*inertia_aggs).first() if centres_by_k else ()
    rows = [
        (k, n_points, inertia, centres)
        for (k, centres), inertia in zip(centres_by_k.items(), inertias)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "k int, n_points bigint, inertia double, centres array<array<double>>",
    )


def save_centres(spark: SparkSession, centres: Centres, path: str) -> None:
    """Save the centres with their cluster indices."""
    write_table(create_local_df(spark, enumerate(centres), _SCHEMA), path)


def load_centres(spark: SparkSession, path: str) -> Centres:
    """Load the centres written by `save_centres`, ordered by cluster index."""
    return [
        row.centre for row in sorted(spark.read.schema(_SCHEMA).parquet(path).collect())
    ]
