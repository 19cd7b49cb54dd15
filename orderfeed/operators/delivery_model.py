"""A model that predicts an order's delivery time in days."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    percentile,
    weekday,
    when,
)

from orderfeed.functions.rows import or_zero
from orderfeed.operators.skew import join_per_key
from orderfeed.scratch import materialize

# Pseudo-counts of zero-effect orders added to each level, which shrink rare levels toward zero.
_PRIOR_ORDERS = {"category": 1, "quantity_band": 3, "weekday": 3, "product_id": 30}
_MAX_QUANTITY_BAND = 10
_OUTLIER_QUANTILE = 0.995


def actual_days() -> Column:
    """Return the days from order to delivery, or null unless completed with valid dates."""
    days = datediff("delivery_date", "order_date")
    return when((col("order_status") == "Completed") & (days >= 0), days)


@dataclass(frozen=True)
class DeliveryModel:
    """Additive model: baseline days plus effects for category, quantity, weekday and product.

    ``effects`` maps each factor to a small lookup table of levels and their effects in days. The
    tables are joined to the orders, so any number of categories and products is supported. Unseen
    levels have zero effect.
    """

    base_days: float
    effects: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, orders: DataFrame) -> DeliveryModel:
        """Train on completed ``orders``, fitting each factor to the residuals of earlier ones."""
        order_counts = (
            _with_features(orders.filter(actual_days().isNotNull()))
            .groupBy(*_PRIOR_ORDERS, actual_days().alias("days"))
            .agg(count("*").alias("orders"))
        )
        order_counts = materialize(order_counts, "delivery-cells")
        quantiles_expr = percentile("days", [0.5, _OUTLIER_QUANTILE], col("orders"))
        quantiles = order_counts.agg(quantiles_expr).first()[0]
        if quantiles is None:
            return cls(0.0)
        median, outlier_cap = quantiles

        model = cls(median)
        residual = least("days", lit(outlier_cap)) - col("predicted_days")
        for factor, prior in _PRIOR_ORDERS.items():
            effect = F.sum(residual * col("orders")) / (F.sum("orders") + prior)
            levels = (
                model._summed(order_counts).groupBy(factor).agg(effect.alias("effect"))
            )
            model = replace(
                model, effects=model.effects | {factor: materialize(levels, "effects")}
            )

        # Delays are right-skewed, so the mean overestimates typical orders. Recenter on the median.
        offset = percentile(F.round(residual, 1), 0.5, col("orders"))
        return replace(
            model, base_days=median + model._summed(order_counts).agg(offset).first()[0]
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``, using only features available when the order is placed."""
        days = greatest("predicted_days", lit(0.0)).alias("predicted_days")
        return self._summed(_with_features(orders)).select(*orders.columns, days)

    def _summed(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("predicted_days", lit(self.base_days))
        for factor, levels in self.effects.items():
            rows = (
                join_per_key(rows, levels, [factor], "left")
                .withColumn("predicted_days", col("predicted_days") + or_zero("effect"))
                .drop("effect")
            )
        return rows


def _with_features(orders: DataFrame) -> DataFrame:
    band = least(greatest("quantity", lit(0)), lit(_MAX_QUANTITY_BAND))
    return orders.withColumns({"quantity_band": band, "weekday": weekday("order_date")})
