"""Weekly component demand forecasts for purchasing.

A single component's weekly demand is too noisy to show a trend, but the shop's total is not. The forecast is
therefore top-down: the total is extrapolated with a damped linear trend and allocated by each component's recent share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, when

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.documents import record
from stallkeeper.functions.times import utc_week_start
from stallkeeper.operators.catalogue.inventory import build_bill_of_materials
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.orders.documents import explode_order_lines
from stallkeeper.session import materialize

HORIZON_WEEKS = 4
_HALF_LIFE_WEEKS = 8


def aggregate_weekly_demand(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Sum the ordered `units` per component and week. Weeks without demand have no row."""
    lines = explode_order_lines(orders.filter(col("created_at").isNotNull())).filter(
        col("quantity") > 0
    )
    weekly_sales = lines.groupBy("sku", utc_week_start("created_at").alias("week")).agg(
        F.sum("quantity").alias("sold")
    )
    component_sales = lookup_join(
        weekly_sales, build_bill_of_materials(listings), "sku"
    )
    return component_sales.groupBy("component_id", "week").agg(
        F.sum(col("sold") * col("per_unit")).alias("units")
    )


def forecast_demand(orders: DataFrame, listings: DataFrame, today: date) -> DataFrame:
    """Forecast demand from the current week onward, and backtest over the most recent full weeks.

    Each phase uses only orders placed before its first week. `mean_units` is the baseline
    prediction: the simple mean of the preceding weeks.
    """
    this_week = today - timedelta(days=today.weekday())
    demand = materialize(aggregate_weekly_demand(orders, listings))
    components = build_bill_of_materials(listings).select("component_id").distinct()
    backtest = (
        _forecast_from_week(
            demand, components, this_week - timedelta(weeks=HORIZON_WEEKS)
        )
        .join(demand, ["component_id", "week"], "left")
        .withColumns({"phase": lit("backtest"), "actual_units": coalesce_zero("units")})
    )
    future = _forecast_from_week(demand, components, this_week).withColumn(
        "phase", lit("future")
    )
    combined = backtest.unionByName(future, allowMissingColumns=True)
    return combined.select(
        "component_id", "week", "phase", "actual_units", "forecast_units", "mean_units"
    )


def compute_backtest_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute backtest error of the forecast and of the simple-mean baseline."""
    return forecast.filter(col("phase") == "backtest").agg(
        F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(col("mean_units") - col("actual_units"))).alias(
            "four_week_mean_error"
        ),
    )


def _forecast_from_week(
    demand: DataFrame, components: DataFrame, first_week: date
) -> DataFrame:
    age = col("age")
    history = demand.withColumn(
        "age", (datediff(lit(first_week), "week") / 7).cast("int")
    ).filter(age > 0)
    weighted_units = F.sum(col("units") * F.pow(0.5, age / _HALF_LIFE_WEEKS)).alias(
        "weighted"
    )
    units_by_age = dict(history.groupBy("age").agg(F.sum("units")).collect())
    weighted_total = sum(
        units * 0.5 ** (age_weeks / _HALF_LIFE_WEEKS)
        for age_weeks, units in units_by_age.items()
    )

    recent_mean = F.sum(when(age <= HORIZON_WEEKS, col("units"))) / HORIZON_WEEKS
    component_stats = components.join(
        history.groupBy("component_id").agg(weighted_units, recent_mean.alias("mean")),
        "component_id",
        "left",
    )
    share = coalesce_zero("weighted") / (weighted_total or 1.0)
    weekly_forecasts = (
        record(week=first_week + timedelta(weeks=offset), forecast_units=share * total)
        for offset, total in enumerate(_extrapolate_trend(units_by_age))
    )
    return component_stats.select(
        "component_id",
        coalesce_zero("mean").alias("mean_units"),
        inline(array(*weekly_forecasts)),
    )


def _extrapolate_trend(units_by_age: dict[int, int]) -> list[float]:
    """Extrapolate weekly totals with an exponentially weighted linear regression over all weeks since the first sale.

    The less variance the slope explains, the more it is damped, so a short or noisy history
    gives a nearly flat forecast.
    """
    ages = np.arange(1, max(units_by_age, default=1) + 1)
    units = np.array([units_by_age.get(age, 0) for age in ages])
    weights = 0.5 ** (ages / _HALF_LIFE_WEEKS)
    mean_age = np.average(ages, weights=weights)
    mean_units = np.average(units, weights=weights)
    centred_times = mean_age - ages
    deviations = units - mean_units
    slope = weights @ (centred_times * deviations) / (weights @ centred_times**2 or 1)
    scaled_explained_ss = max(len(ages) - 2, 0) * weights @ (slope * centred_times) ** 2
    residual_ss = weights @ (deviations - slope * centred_times) ** 2
    damped_slope = (
        slope * scaled_explained_ss / (scaled_explained_ss + residual_ss or 1)
    )
    return (
        (mean_units + damped_slope * (mean_age + np.arange(HORIZON_WEEKS)))
        .clip(min=0)
        .tolist()
    )
