"""Forecasting models trained on fleet-wide or feed-wide history and scored on later data."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    greatest,
    least,
    lit,
    median,
    pmod,
    posexplode,
    try_divide,
    when,
)

from tallytide.functions import times
from tallytide.functions.picks import latest_value
from tallytide.functions.times import DEFAULT_TIMEZONE, HOUR, Instant
from tallytide.operators.filters import filter_non_null_samples
from tallytide.plans.fact_reports import daily_sums
from tallytide.plans.monitoring import CPU, OVERLOAD_PERCENT
from tallytide.workspace import pin

# Round coefficients so that predictions do not depend on task completion order.
_COEFFICIENT_DIGITS = 4


def filter_valid_cpu_samples(samples: DataFrame) -> DataFrame:
    """Keep CPU samples between 0 and 100 percent. Failed readings are reported as negative."""
    return filter_non_null_samples(samples, CPU).filter(col("value").between(0, 100))


def build_hourly_features(samples: DataFrame) -> DataFrame:
    """Build one example per host and UTC hour that directly follows another hour with samples.

    `mean` and `overloaded` are the labels. `previous_mean` and `features` use only earlier hours:
    the last two, the host's full history, and its history at the same hour of day.
    """
    hourly = samples.groupBy("group_name", times.utc_hour()).agg(
        avg("value").alias("mean"),
        (F.max("value") >= OVERLOAD_PERCENT).alias("overloaded"),
        latest_value().alias("last"),
    )
    host_window = Window.partitionBy("group_name").orderBy("hour_start")
    history_window = host_window.rowsBetween(Window.unboundedPreceding, -1)
    seasonal_window = history_window.partitionBy(
        "group_name", times.hour_of_day("hour_start", "UTC")
    )

    def to_fraction(percent_col: str) -> Column:
        return least(greatest(col(percent_col) / 100, lit(0.0)), lit(1.0))

    load = to_fraction("mean")
    overloaded = col("overloaded").cast("double")
    days_seen = count("*").over(seasonal_window)

    def seasonal_mean(column: Column) -> Column:
        """Return the hour-of-day mean, smoothed with the host's overall mean as one extra observation."""
        total = coalesce(F.sum(column).over(seasonal_window), lit(0.0))
        return (total + avg(column).over(history_window)) / (days_seen + 1)

    hourly = hourly.withColumns(
        {
            "usual_load": seasonal_mean(load),
            "usual_hot": seasonal_mean(overloaded),
            "trust": days_seen / (days_seen + 1),
        }
    )

    def lag(column: Column, offset: int = 1) -> Column:
        return F.lag(column, offset).over(host_window)

    overall_load = avg(load).over(history_window)
    seasonal_load = col("usual_load")
    features = [
        lag(load),
        coalesce(lag(load, 2), overall_load),
        lag(to_fraction("last")),
        lag(overloaded),
        lag(overloaded) * coalesce(lag(overloaded, 2), lit(0.0)),
        lag((col("last") >= OVERLOAD_PERCENT).cast("double")),
        overall_load,
        avg(overloaded).over(history_window),
        seasonal_load,
        col("usual_hot"),
        coalesce(lag(seasonal_load), overall_load),
        col("trust") * (seasonal_load - lag(load)),
    ]
    is_consecutive = lag(col("hour_start")) == times.add_duration("hour_start", -HOUR)
    examples = hourly.select(
        "group_name",
        "hour_start",
        "mean",
        "overloaded",
        lag(col("mean")).alias("previous_mean"),
        array(*features).alias("features"),
        is_consecutive.alias("follows"),
    )
    return examples.filter("follows").drop("follows")


def cpu_next_hour_forecast(samples: DataFrame, scored_from: Instant) -> DataFrame:
    """Predict each host's mean CPU usage one hour ahead, for hours from `scored_from` onward.

    A single fleet-wide ridge regression is trained on the hours before `scored_from`. Without
    training data, the forecast falls back to the previous hour's mean.
    """
    train_df, test_df = _train_test_split(
        build_hourly_features(filter_valid_cpu_samples(samples)), scored_from, "mean"
    )
    predicted = col("previous_mean")
    if not train_df.isEmpty():
        predicted = _fit_linear_predictor(train_df, "gaussian", penalty=0.01)
    return test_df.select(
        "group_name",
        "hour_start",
        "previous_mean",
        col("mean").alias("actual"),
        least(greatest(predicted, lit(0.0)), lit(100.0)).alias("predicted"),
    )


def overload_risk(samples: DataFrame, scored_from: Instant) -> DataFrame:
    """Predict each host's probability of CPU overload in the next hour, from `scored_from` onward.

    A single fleet-wide logistic regression is trained on the hours before `scored_from`. If the
    training data lacks either class, the risk falls back to its smoothed overload rate.
    """
    train_df, test_df = _train_test_split(
        build_hourly_features(filter_non_null_samples(samples, CPU)),
        scored_from,
        "overloaded",
    )
    example_count, overload_count = train_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    risk = lit((overload_count + 0.5) / (example_count + 1))
    if 0 < overload_count < example_count:
        risk = 1 / (1 + exp(-_fit_linear_predictor(train_df, "binomial", penalty=1e-4)))
    return test_df.select("group_name", "hour_start", "overloaded", risk.alias("risk"))


def group_count_forecast(
    facts: DataFrame,
    first_day: date,
    min_days: int = 14,
    weeks: int = 4,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Forecast daily sums for the week starting `first_day`, alongside actual and prior-week sums.

    The forecast is the group's daily mean over the last `weeks` weeks times a weekday factor. The
    factors are pooled across groups because a few weeks of a single group's data are too noisy.
    Only groups with facts on at least `min_days` earlier days are forecast.
    """
    age, cnt = col("age"), col("cnt")
    group_sums = pin(
        daily_sums(facts, zone).select(
            "group_name",
            datediff(lit(first_day), "local_day").alias("age"),
            cnt.cast("double").alias("cnt"),
        )
    )
    # Cap daily sums relative to the group's median so that outliers do not dominate the mean.
    group_window = Window.partitionBy("group_name")
    cap = 10 * median(F.abs(cnt)).over(group_window)
    history = (
        group_sums.filter(age > 0)
        .select(
            "group_name",
            "age",
            least(greatest(cnt, lit(0.0)), cap).alias("cnt"),
            count("*").over(group_window).alias("days_seen"),
            least(F.max(age).over(group_window), lit(7 * weeks)).alias("span"),
        )
        .filter(col("days_seen") >= min_days)
        .withColumn("cnt", when(age <= col("span"), cnt).otherwise(0.0))
        .withColumn("level", F.sum(cnt).over(group_window) / col("span"))
    )
    factors = _weekday_factors(history)

    days_ahead = col("ahead")
    forecasts = history.select("group_name", "level").distinct()
    forecasts = forecasts.select("*", posexplode(lit(factors)).alias("ahead", "factor"))
    for name, lag_days in (("week_before", 7), ("actual", 0)):
        observed = group_sums.select(
            "group_name", (lag_days - age).alias("ahead"), cnt.alias(name)
        )
        observed_week = observed.filter(days_ahead.between(0, 6))
        forecasts = forecasts.join(observed_week, ["group_name", "ahead"], "left")
    return forecasts.fillna(0.0).select(
        "group_name",
        date_add(lit(first_day), days_ahead).alias("local_day"),
        "week_before",
        "actual",
        (col("level") * col("factor")).alias("predicted"),
    )


def _train_test_split(
    examples: DataFrame, scored_from: Instant, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split examples at `scored_from` into a training set in MLlib format and a test set."""
    examples = pin(examples)
    is_training = col("hour_start") < times.timestamp_literal(scored_from)
    train_df = examples.filter(is_training).select(
        array_to_vector(col("features")).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    return train_df, examples.filter(~is_training)


def _fit_linear_predictor(train_df: DataFrame, family: str, penalty: float) -> Column:
    """Fit a GLM and return its linear predictor over `features` as a column expression."""
    estimator = GeneralizedLinearRegression(
        family=family, regParam=penalty, maxIter=12, tol=1e-3
    )
    try:
        model = estimator.fit(train_df.persist())
    finally:
        train_df.unpersist()
    score = lit(round(model.intercept, _COEFFICIENT_DIGITS))
    for index, weight in enumerate(model.coefficients):
        score += col("features")[index] * round(float(weight), _COEFFICIENT_DIGITS)
    return score


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return weekday seasonality factors for the next seven days, relative to a group's daily mean."""
    ratio_to_mean = try_divide("cnt", "level")
    weekday_sums = history.groupBy(pmod(-col("age"), lit(7))).agg(F.sum(ratio_to_mean))
    totals = {days_ahead: total or 0.0 for days_ahead, total in weekday_sums.collect()}
    mean = sum(totals.values()) / 7
    factors = [
        totals.get(days_ahead, 0.0) / mean if mean else 1.0 for days_ahead in range(7)
    ]
    return [round(factor, _COEFFICIENT_DIGITS) for factor in factors]
