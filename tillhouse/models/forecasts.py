"""One-week forecasts, trained only on data before the target week and returned alongside the actuals."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import default_if_null, total
from tillhouse.operators.filters import filter_date_key
from tillhouse.periods import Period
from tillhouse.plans.footfall import aggregate_daily_store_visitors
from tillhouse.plans.till import filter_sales, filter_valid_item_lines
from tillhouse.storage.workspace import materialize_with_metric

# Weekly exponential decay factors for each store's level and for the recent chain-wide trend.
_LEVEL_DECAY, _PACE_DECAY = 0.95, 0.5
# Prior strength, in visitors, for shrinking a store's weekday seasonality towards the chain's.
_PRIOR_VISITORS = 1_000

# Trailing windows for the mean demand features, in addition to the item's full history.
_LOOKBACK_WEEKS = (1, 2, 4, 8)


def forecast_footfall(
    footfall: DataFrame, stores: DataFrame, week: Period
) -> DataFrame:
    """Forecast daily visitors per store, returning ``actual``, ``baseline`` (seven days earlier) and ``predicted``.

    The model multiplies the store's smoothed level, its weekday seasonality and a chain-wide trend (recent traffic
    relative to the chain's level). Pooling the last two across stores avoids overfitting small stores.
    """
    daily_visitors = aggregate_daily_store_visitors(footfall, stores).withColumns(
        {
            "age": _weeks_before(week),
            "offset": F.pmod(F.datediff("day", F.lit(week.first)), F.lit(7)),
        }
    )
    age, visitors = F.col("age"), F.col("visitors")

    def apply_decay(decay: float) -> Column:
        return F.when(
            age > 0, F.greatest(visitors, F.lit(0)) * F.pow(F.lit(decay), age - 1)
        )

    def weighted_weekly_mean(decay: float) -> Column:
        history_weeks = F.datediff(F.lit(week.first), F.min("day")) / 7
        return F.try_divide(
            F.sum(apply_decay(decay)) * (1 - decay),
            1 - F.pow(F.lit(decay), history_weeks),
        )

    def sum_by_weekday(value: Column, data_type: str) -> Column:
        return F.array(
            *(
                total(F.when(F.col("offset") == offset, value), data_type)
                for offset in range(7)
            )
        )

    fitted = daily_visitors.groupBy("warehouse").agg(
        weighted_weekly_mean(_LEVEL_DECAY).alias("level"),
        weighted_weekly_mean(_PACE_DECAY).alias("recent"),
        F.sum(apply_decay(_LEVEL_DECAY)).alias("evidence"),
        sum_by_weekday(apply_decay(_LEVEL_DECAY), "double").alias("pattern"),
        sum_by_weekday(F.when(age == 0, visitors), "bigint").alias("actual"),
        sum_by_weekday(F.when(age == 1, visitors), "bigint").alias("baseline"),
    )
    shares = (
        F.coalesce(
            F.try_divide(F.sum(fitted.pattern[d]), F.sum("evidence")), F.lit(1 / 7)
        )
        for d in range(7)
    )
    pooled = F.array(
        default_if_null(F.try_divide(F.sum("recent"), F.sum("level"))), *shares
    )
    fitted, (trend, *chain_shares) = materialize_with_metric(
        fitted.where(F.isnotnull("level")), "traffic", pooled
    )

    offset = F.col("offset")
    prior = F.lit(chain_shares)[offset] * _PRIOR_VISITORS
    share_of_week = (F.col("pattern")[offset] + prior) / (
        F.col("evidence") + _PRIOR_VISITORS
    )
    return fitted.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(6)))
    ).select(
        "warehouse",
        F.date_add(F.lit(week.first), offset).alias("traffic_day"),
        F.col("actual")[offset].alias("actual"),
        F.col("baseline")[offset].alias("baseline"),
        (F.col("level") * share_of_week * trend).alias("predicted"),
    )


def forecast_item_demand(pos_lines: DataFrame, week: Period) -> DataFrame:
    """Forecast units for each previously sold item, returning ``actual``, ``baseline`` (prior week) and ``predicted``.

    Most items sell too little to model individually, so one pooled ridge regression predicts weekly log demand from
    its means over trailing windows and the item's full history. Every trading week after an item's first is a training
    example. With only one week of history there are no examples, and the forecast falls back to the baseline.
    """
    sales = filter_sales(
        filter_date_key(pos_lines, "create_date", Period.until(week.last))
    )
    lines = (
        filter_valid_item_lines(sales)
        .where(F.col("invoice_quantity") > 0)
        .withColumn("age", _weeks_before(week))
    )
    weekly_demand = lines.groupBy("item_number", "age").agg(
        F.sum("invoice_quantity").alias("pieces")
    )
    weekly_demand, trading_weeks = materialize_with_metric(
        weekly_demand, "demand", F.collect_set("age")
    )
    age = F.col("age")
    items = weekly_demand.groupBy("item_number").agg(
        total(F.when(age == 0, F.col("pieces"))).alias("actual"),
        total(F.when(age == 1, F.col("pieces"))).alias("baseline"),
        F.sort_array(
            F.collect_list(
                F.when(age > 0, F.struct(age, F.log1p("pieces").alias("log")))
            )
        ).alias("history"),
        F.max(age).alias("weeks_known"),
    )
    items = items.where("weeks_known > 0")

    predicted = F.col("baseline").cast("double")
    if target_ages := sorted(set(trading_weeks) - {0})[:-1]:
        target_age = F.col("target")
        examples = items.withColumn("target", F.explode(F.lit(target_ages))).where(
            target_age < F.col("weeks_known")
        )
        features = array_to_vector(F.array(*_demand_features(target_age)))
        examples = examples.select(
            _log_demand(target_age, target_age).alias("label"),
            features.alias("features"),
        )
        model = LinearRegression(solver="normal", regParam=0.01).fit(examples)
        terms = (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, _demand_features(F.lit(0)))
        )
        predicted = F.expm1(F.greatest(sum(terms, F.lit(model.intercept)), F.lit(0.0)))
    return items.select(
        "item_number", "actual", "baseline", predicted.alias("predicted")
    )


def _weeks_before(week: Period) -> Column:
    """Return the age of ``day`` in weeks: 0 within ``week``, 1 for the previous week, and so on."""
    return F.floor(F.datediff(F.lit(week.last), "day") / 7).cast("int")


def _demand_features(target_age: Column) -> list[Column]:
    """Return mean log demand per lookback window (truncated at the item's first sale) and inverse history length."""
    history_weeks = F.col("weeks_known") - target_age
    lookbacks = [
        *(F.least(history_weeks, F.lit(weeks)) for weeks in _LOOKBACK_WEEKS),
        history_weeks,
    ]
    return [
        *(
            _log_demand(target_age + 1, target_age + weeks) / weeks
            for weeks in lookbacks
        ),
        1 / history_weeks,
    ]


def _log_demand(min_age: Column, max_age: Column) -> Column:
    """Sum an item's weekly log demand from ``min_age`` to ``max_age``, inclusive."""
    in_range = F.filter("history", lambda week: week["age"].between(min_age, max_age))
    return F.aggregate(in_range, F.lit(0.0), lambda acc, week: acc + week["log"])
