"""Prepare readings for 30-minute-ahead climate prediction: gap filling, feature engineering and scaling."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tablewright.functions.dates import calendar_features
from tablewright.functions.logic import alias_columns
from tablewright.models.encoding import Vocabulary, fit_vocabulary, one_hot
from tablewright.models.scaling import Scaler, fit_minmax, load_scalers, save_scalers
from tablewright.models.training_rows import feature_array
from tablewright.operators.profiling import find_uninformative_columns
from tablewright.operators.repair import interpolate
from tablewright.operators.reshape import unpivot_by_entity
from tablewright.operators.series import Series, with_horizon_targets
from tablewright.operators.splits import TRAIN_FILTER, split_by_position
from tablewright.plans.greenhouse.messages import (
    CONTINUOUS_SENSORS,
    FIELDS,
    MINUTE_COLUMN,
    READING_KEY_COLUMNS,
    SENSORS,
    load_series,
)
from tablewright.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    resolve_output_dir,
)
from tablewright.sources.sinks import write_table

HORIZON = 30
TRAIN_SHARE = 0.8
INTERPOLATION_DEGREES = dict.fromkeys(CONTINUOUS_SENSORS, 3)
CLIMATE_FIELDS = sorted(
    field
    for field in SENSORS
    if field.startswith(("sensor_inner_", "sensor_plantation_"))
)
TARGET_COLUMNS = [f"{field}_target" for field in CLIMATE_FIELDS]
CALENDAR_COLUMNS = ("month", "hour", "season")
CATEGORICAL_COLUMNS = (
    "day_night",
    *CALENDAR_COLUMNS,
    *(field for field in FIELDS if field.endswith("run_status")),
)

_COLUMNS_SCHEMA = "field string, dropped_as string, levels array<double>"


@dataclass(frozen=True)
class Preparation:
    """Preprocessor fitted on the training set that transforms readings into scaled features and targets."""

    dropped: Mapping[str, str]
    vocabulary: Vocabulary
    features: Scaler
    targets: Scaler

    def apply(self, examples: DataFrame, need_targets: bool = True) -> DataFrame:
        """Drop incomplete examples, then encode and scale the rest. `unscaled` holds the original climate values."""
        encoded = _drop_incomplete_examples(
            examples, self.dropped, need_targets
        ).withColumns(one_hot(self.vocabulary))
        scaled_columns = {
            name: scale.apply(name)
            for name, scale in (self.features | self.targets).items()
        }
        key_columns = [
            name for name in (*READING_KEY_COLUMNS, "split") if name in encoded.columns
        ]
        return encoded.select(
            *key_columns,
            struct(*CLIMATE_FIELDS, *TARGET_COLUMNS).alias("unscaled"),
            *alias_columns(scaled_columns),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the dropped fields, the category levels, and the feature and target scaling ranges."""
        rows = [
            (name, self.dropped.get(name), self.vocabulary.get(name))
            for name in (*self.dropped, *self.vocabulary)
        ]
        run_concurrently(
            spark,
            lambda: write_table(
                create_local_df(spark, rows, _COLUMNS_SCHEMA), f"{path}/columns"
            ),
            lambda: save_scalers(
                spark,
                {"features": self.features, "targets": self.targets},
                f"{path}/ranges",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load a preprocessor written by `save`."""
        rows = spark.read.schema(_COLUMNS_SCHEMA).parquet(f"{path}/columns").collect()
        scalers = load_scalers(spark, f"{path}/ranges")
        dropped_fields = {row.field: row.dropped_as for row in rows if row.dropped_as}
        vocabulary = {row.field: row.levels for row in rows if not row.dropped_as}
        return cls(dropped_fields, vocabulary, scalers["features"], scalers["targets"])


def _drop_incomplete_examples(
    examples: DataFrame, dropped_fields: Mapping[str, str], need_targets: bool = True
) -> DataFrame:
    return examples.dropna(
        subset=[field for field in FIELDS if field not in dropped_fields]
        + TARGET_COLUMNS * need_targets
    )


def load_split_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Series]:
    """Load each controller's readings with a chronological split. `measured` holds the values before interpolation."""
    readings, series = load_series(spark, data_dir)
    return (
        split_by_position(readings, series, TRAIN_SHARE).withColumn(
            "measured", struct(*FIELDS)
        ),
        series,
    )


def build_examples(
    readings: DataFrame, series: Series, horizon: int = HORIZON
) -> DataFrame:
    """Interpolate missing values, then add calendar features and climate targets `horizon` rows ahead.

    If the readings have a `split` column, targets never cross the split boundary.
    """
    passthrough_columns = [
        name for name in ("split", "measured") if name in readings.columns
    ]
    examples = with_horizon_targets(
        interpolate(readings, series, INTERPOLATION_DEGREES),
        series.per(*passthrough_columns[:1]),
        CLIMATE_FIELDS,
        horizon,
    )
    return examples.select(
        *READING_KEY_COLUMNS,
        *passthrough_columns,
        *FIELDS,
        *alias_columns(calendar_features(MINUTE_COLUMN, CALENDAR_COLUMNS)),
        *TARGET_COLUMNS,
    )


def fit_preprocessor(train_df: DataFrame) -> Preparation:
    """Identify constant fields to drop, then fit the category vocabulary and min-max scalers."""
    dropped_fields = find_uninformative_columns(train_df.select("measured.*"), FIELDS)
    complete_examples = _drop_incomplete_examples(train_df, dropped_fields)
    vocabulary = fit_vocabulary(
        complete_examples,
        [name for name in CATEGORICAL_COLUMNS if name not in dropped_fields],
    )
    one_hot_columns = one_hot(vocabulary)
    feature_columns = sorted(
        [
            *one_hot_columns,
            *(
                field
                for field in FIELDS
                if field not in dropped_fields and field not in CATEGORICAL_COLUMNS
            ),
        ]
    )
    ranges = fit_minmax(
        complete_examples.withColumns(one_hot_columns),
        [*feature_columns, *TARGET_COLUMNS],
        min_range=1e-9,
    )
    return Preparation(
        dropped_fields,
        vocabulary,
        *(
            {name: ranges[name] for name in names}
            for names in (feature_columns, TARGET_COLUMNS)
        ),
    )


def telemetry_gap_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill gaps in the continuous sensors by local cubic interpolation, and write the table with its gaps flagged.

    Returns one row per missing value, with the interpolated value (`filled`), if any, and the gap length.
    """
    readings, series = load_series(spark, data_dir)
    interpolated = series.unsplit(
        interpolate(readings, series, INTERPOLATION_DEGREES, gap_lengths=True)
    )
    interpolated = write_table(
        interpolated, f"{resolve_output_dir(spark, out_dir)}/telemetry_filled"
    )
    gap_columns = {
        field: {"filled": field, "gap_rows": f"{field}_gap_rows"}
        for field in INTERPOLATION_DEGREES
    }
    return unpivot_by_entity(
        interpolated, "field", gap_columns, READING_KEY_COLUMNS
    ).filter("gap_rows IS NOT NULL")


def telemetry_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Write scaled `features` and the ten climate `targets` per split, as arrays sorted by name in code point order.

    The preprocessor is fitted on the training set and saved, then reloaded to transform all rows.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    examples = materialize(build_examples(*load_split_series(spark, data_dir), horizon))
    fit_preprocessor(examples.filter(TRAIN_FILTER)).save(
        spark, f"{output_dir}/telemetry_preparation"
    )
    preprocessor = Preparation.load(spark, f"{output_dir}/telemetry_preparation")
    vectors = {
        "features": feature_array(list(preprocessor.features)),
        "targets": feature_array(TARGET_COLUMNS),
    }
    training_table = preprocessor.apply(examples).select(
        *READING_KEY_COLUMNS, "split", *alias_columns(vectors)
    )
    return write_table(
        training_table, f"{output_dir}/telemetry_training", ["split"], few_folders=True
    )
