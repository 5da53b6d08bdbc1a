"""Daily demand forecasting per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.outcome import ModelResult
from tallyhouse.runtime.scratch import materialise

# Weekly exponential decay factors for the category level and the day-of-week seasonality.
LEVEL_DECAY = 0.75
SEASONAL_DECAY = 0.97


def forecast_demand(
    lines: DataFrame,
    start: date,
    horizon_days: int = 28,
    outlier_cap_factor: float | None = 2,
) -> ModelResult:
    """Forecast daily units per category for ``horizon_days`` days from ``start``, alongside the actual units.

    Training uses only dates before ``start``. The forecast is the category's smoothed weekly volume times the
    weekday's share of weekly sales, pooled across categories. The seasonal naive baseline repeats the last week.

    Daily training values are capped at ``outlier_cap_factor`` times the category's 90th percentile, so that one bulk
    order cannot dominate the level. Pass None to disable the cap. Actuals are never capped.
    """
    sales = lines.where(
        "category IS NOT NULL AND order_date IS NOT NULL AND quantity > 0"
    )
    sales_by_day = sales.groupBy(
        "category", F.expr(f"datediff(order_date, DATE '{start}') AS day")
    )
    daily_units = materialise(
        sales_by_day.agg(F.expr("sum(quantity) AS units")), "daily-units"
    )

    p90_units = "approx_percentile(units, 0.9) OVER (PARTITION BY category)"
    history = daily_units.where("day < 0").selectExpr(
        "category",
        "pmod(day, 7) AS weekday",
        "(-day - 1) DIV 7 AS weeks_ago",
        (
            f"least(units, {outlier_cap_factor} * {p90_units}) AS units"
            if outlier_cap_factor
            else "units"
        ),
    )
    # Weeks without sales have no rows, but still count towards the total weight.
    total_weight = f"(1 - pow({LEVEL_DECAY}, max(weeks_ago) + 1)) / {1 - LEVEL_DECAY}"
    levels = history.groupBy("category").agg(
        F.expr(
            f"sum(units * pow({LEVEL_DECAY}, weeks_ago)) / ({total_weight}) AS weekly_units"
        )
    )
    seasonality = history.groupBy("weekday").agg(
        F.expr(f"sum(units * pow({SEASONAL_DECAY}, weeks_ago)) AS weight")
    )
    weekday_shares = seasonality.selectExpr(
        "weekday", "try_divide(weight, sum(weight) OVER ()) AS share"
    )
    last_week = daily_units.where("day BETWEEN -7 AND -1").selectExpr(
        "category", "day + 7 AS weekday", "units AS repeated"
    )

    horizon = levels.selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS day"
    ).selectExpr("*", "day % 7 AS weekday")
    forecasts = (
        horizon.join(weekday_shares, "weekday", "left")
        .join(last_week, ["category", "weekday"], "left")
        .join(daily_units, ["category", "day"], "left")
        .selectExpr(
            "category",
            f"date_add(DATE '{start}', day) AS forecast_date",
            "nvl(units, 0) AS actual_units",
            "weekly_units * nvl(share, 0) AS forecast_units",
            "nvl(repeated, 0) AS repeated",
        )
    )
    errors = forecasts.selectExpr(
        "sum(abs(forecast_units - actual_units))", "sum(abs(repeated - actual_units))"
    )
    return ModelResult(
        forecasts.drop("repeated"), "absolute error", *errors.first()
    ).logged()
