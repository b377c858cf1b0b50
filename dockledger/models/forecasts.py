"""Short-term station forecasts, trained and scored on a chronological train/test split.

Both models use a station's current inventory and its seasonal averages for the hour of day. The
averages are leave-one-out means over training examples only, which prevents look-ahead bias in
the forecasts and target leakage in training.
"""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.clock import hour_of_day, hour_start, is_weekend
from dockledger.functions.health import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    in_service,
    is_constrained,
)
from dockledger.functions.numbers import sum_if
from dockledger.operators.hourly import hourly_readings, pair_readings
from dockledger.operators.joins import filter_known_stations
from dockledger.operators.mart import classify_health
from dockledger.session import checkpoint

FORECAST_HOURS = 3
TRAINING_PERCENT = 80

# Minimal regularization to keep the fit well-defined when features are collinear.
_REG_PARAM = 1e-4
# Scales, in bikes, of the tanh applied to a station's margin over the health thresholds.
_MARGIN_SCALES = (3, 9)


def split_examples(readings: DataFrame, hours: int) -> DataFrame:
    """Pair readings ``hours`` apart and flag each pair as training or test with ``is_training``.

    The last 20% of distinct example hours form the test set. Examples that span the cutoff are
    dropped, since their labels would leak into training.
    """
    examples = checkpoint(pair_readings(readings, hours))
    example_hours = F.sort_array(F.collect_set("hour"))
    cutoff_index = (F.array_size(example_hours) * TRAINING_PERCENT / 100).cast("int")
    cutoff = F.lit(examples.agg(F.get(example_hours, cutoff_index)).first()[0])
    return examples.withColumn("is_training", F.col("hour") + hours < cutoff).where(
        F.col("is_training") | (F.col("hour") >= cutoff)
    )


def _seasonal_delta_features(
    prefix: str, value: Column, baseline: Column
) -> dict[str, Column]:
    """Return the leave-one-out mean of ``value`` per station and hour of day, minus ``baseline``.

    One feature covers all days and the other the same day type (weekday or weekend). Means are
    smoothed with one pseudo-observation at ``baseline``, so sparse history shrinks the feature
    towards 0 and no history gives 0.
    """
    hour = F.col("hour")
    train_indicator = F.col("is_training").cast("int")
    features = {}
    for day_scope, extra_keys in (("any", []), ("like", [is_weekend(hour)])):
        window = Window.partitionBy("station_id", hour_of_day(hour), *extra_keys)
        total = (
            sum_if(F.col("is_training"), value).over(window) - train_indicator * value
        )
        count = F.sum(train_indicator).over(window) - train_indicator
        features[f"{prefix}_{day_scope}_day"] = (total + baseline) / (
            count + 1
        ) - baseline
    return features


def _expected_change_features() -> dict[str, Column]:
    """Return seasonal features for the mean change in bikes and the gap to the mean bike count."""
    now = F.col("now.bikes").cast("double")
    later = F.col("later.bikes").cast("double")
    return _seasonal_delta_features(
        "change", later - now, F.lit(0.0)
    ) | _seasonal_delta_features("level", later, now)


def _train_test_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint(examples)
    return examples.where("is_training"), examples.where("NOT is_training")


def _assemble_features(examples: DataFrame, features: Iterable[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )


def forecast_bikes(
    facts: DataFrame, stations: DataFrame, hours: int = FORECAST_HOURS
) -> DataFrame:
    """Return test-set readings with actual bikes ``hours`` ahead and a linear regression forecast."""
    readings = hourly_readings(facts, F.col("bikes_available").alias("bikes"))
    examples = split_examples(filter_known_stations(readings, stations), hours)
    change = F.col("later.bikes").cast("double") - F.col("now.bikes")
    features = _expected_change_features()
    train_set, test_set = _train_test_split(
        examples.withColumns({"label": change, **features})
    )
    if train_set.isEmpty():
        predictions = test_set.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(regParam=_REG_PARAM, solver="normal")
        model = regression.fit(_assemble_features(train_set, features))
        predictions = model.transform(_assemble_features(test_set, features))
    return predictions.select(
        "station_id",
        hour_start(F.col("hour")).alias("hour_start"),
        F.col("now.bikes").alias("bikes_now"),
        F.col("later.bikes").alias("bikes_later"),
        F.greatest(F.col("now.bikes") + F.col("prediction"), F.lit(0.0)).alias(
            "predicted_bikes"
        ),
    )


def predict_constraint(
    facts: DataFrame, stations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return test-set readings with a logistic regression probability of being constrained next hour."""
    readings = hourly_readings(
        classify_health(facts, thresholds),
        F.col("bikes_available").alias("bikes"),
        F.col("docks_available").alias("docks"),
        in_service().alias("in_service"),
        is_constrained().alias("constrained"),
    )
    examples = split_examples(filter_known_stations(readings, stations), hours=1)
    change_features = _expected_change_features()
    constrained, label = (
        F.col(f"{reading}.constrained").cast("double") for reading in ("now", "later")
    )
    risk_features = _seasonal_delta_features("risk", label, constrained)
    examples = examples.withColumns(
        {
            "label": label,
            "expected_change": sum(change_features.values()) / len(change_features),
            **risk_features,
        }
    )

    def margin_feature(change: Column, scale: int) -> Column:
        bike_margin = F.col("now.bikes") + change - thresholds.low_bikes
        dock_margin = F.col("now.docks") - change - thresholds.low_docks
        scaled_margin = F.tanh((F.least(bike_margin, dock_margin) - 0.5) / scale)
        return F.when(F.col("now.in_service"), scaled_margin).otherwise(0.0)

    features = {
        "is_constrained": constrained,
        "is_in_service": F.col("now.in_service").cast("double"),
        "margin_now": margin_feature(F.lit(0.0), _MARGIN_SCALES[0]),
        **{
            f"margin_{scale}": margin_feature(F.col("expected_change"), scale)
            for scale in _MARGIN_SCALES
        },
        **{name: F.col(name) for name in risk_features},
    }
    train_set, test_set = _train_test_split(examples.withColumns(features))
    if train_set.isEmpty():
        predictions = test_set.withColumn("probability", constrained)
    else:
        regression = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
        model = regression.fit(_assemble_features(train_set, features))
        predictions = model.transform(_assemble_features(test_set, features))
        predictions = predictions.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return predictions.select(
        "station_id",
        hour_start(F.col("hour")).alias("hour_start"),
        F.col("now.constrained").alias("constrained_now"),
        F.col("later.constrained").alias("constrained_next"),
        "probability",
    )
