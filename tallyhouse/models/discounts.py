"""Linear regression of quantity sold on discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def discount_response(lines: DataFrame) -> DataFrame:
    """Fit ``quantity = intercept + slope * discount_pct`` per category by least squares, in a single aggregation.

    The coefficients are null if the discount is constant. This is checked on the exact values, because the
    floating-point variance of identical values may not be exactly 0.
    """
    valid_lines = lines.where("quantity > 0 AND discount_pct BETWEEN 0 AND 100")
    moments = valid_lines.groupBy("category").agg(
        F.expr("count(*) AS line_count"),
        F.expr("min(discount_pct) < max(discount_pct) AS discount_varies"),
        F.expr("min(quantity) < max(quantity) AS quantity_varies"),
        F.expr("avg(double(discount_pct)) AS mean_discount"),
        F.expr("avg(quantity) AS mean_quantity"),
        F.expr("var_pop(discount_pct) AS discount_variance"),
        F.expr("var_pop(quantity) AS quantity_variance"),
        F.expr("covar_pop(discount_pct, quantity) AS covariance"),
    )
    slope = "IF(discount_varies, IF(quantity_varies, covariance / discount_variance, 0), NULL)"
    return moments.selectExpr("*", f"{slope} AS slope").selectExpr(
        "category",
        "line_count",
        "slope",
        "mean_quantity - slope * mean_discount AS intercept",
        "IF(quantity_varies, slope * covariance / quantity_variance, NULL) AS r_squared",
    )
