"""Forecast daily withdrawal counts per ATM.

The model is multiplicative: per-ATM level, times network-wide calendar effects, times per-ATM weekly seasonality.
Each factor is a ratio of observed to expected withdrawals, shrunk towards 1 when history is sparse, so low-volume
ATMs fall back to the network-wide pattern. Outlier days, such as a spike of double postings, are capped to limit
their influence.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, least, lit

from starmart.bank.ledger import deduplicate_transactions, filter_atm_withdrawals
from starmart.functions.time import on_or_before
from starmart.session import materialize

BASELINE_DAYS = 91
_CALENDAR_EFFECTS = {
    "weekday": "dayofweek(day)",
    "part_of_month": "least(day(day) - 1, 29) div 5",
    "month": "month(day)",
}
# Prior strength: at this many expected withdrawals, the observed ratio and the prior have equal weight.
_PRIOR_WITHDRAWALS = 200
_LEVEL_HALF_LIFE_DAYS = 120


def daily_withdrawals(
    ledger: DataFrame, atms: DataFrame, forecast_start: date, end_date: date
) -> DataFrame:
    """Return a zero-filled daily `actual_count` through `end_date` for each ATM used before `forecast_start`.

    Each series starts at the ATM's first withdrawal or the start of the baseline period, whichever is earlier.
    """
    withdrawals = filter_atm_withdrawals(
        ledger.filter(on_or_before("transaction_date", end_date)), atms
    )
    counts = (
        deduplicate_transactions(
            withdrawals, "location_id", "date(transaction_date) AS day"
        )
        .groupBy("location_id", "day")
        .agg(F.expr("count(*) AS actual_count"))
    )
    first_day_expr = f"least(opened, date '{forecast_start}' - {BASELINE_DAYS})"
    return (
        counts.groupBy("location_id")
        .agg(F.expr("min(day) AS opened"))
        .filter(f"opened < date '{forecast_start}'")
        .selectExpr(
            "location_id",
            f"explode(sequence({first_day_expr}, date '{end_date}')) AS day",
        )
        .join(counts, ["location_id", "day"], "left")
        .fillna({"actual_count": 0})
    )


def forecast_withdrawals(
    ledger: DataFrame,
    atms: DataFrame,
    forecast_start: date,
    horizon_days: int,
    outlier_factor: float | None = 3,
) -> DataFrame:
    """Return a daily `forecast` per ATM for `horizon_days` days from `forecast_start`, fitted on earlier days only.

    `baseline` (the mean of the last 91 days) and `actual_count` are included for evaluation. To keep a one-off spike
    from inflating the forecast, historical counts are capped at `outlier_factor` * (the ATM's 95th percentile + 1).
    Pass None to disable capping.
    """
    outlier_cap = lit(outlier_factor) * (col("busy_day") + 1)
    by_atm = Window.partitionBy("location_id")
    by_atm_weekday = Window.partitionBy("location_id", "weekday")
    features = materialize(
        daily_withdrawals(
            ledger, atms, forecast_start, forecast_start + timedelta(horizon_days - 1)
        )
        .withColumns(
            {name: F.expr(formula) for name, formula in _CALENDAR_EFFECTS.items()}
        )
        .withColumn("age", datediff(lit(forecast_start), "day"))
        .withColumn(
            "busy_day",
            F.expr("percentile(if(age > 0, actual_count, null), 0.95)").over(by_atm),
        )
        .withColumn("demand", least("actual_count", outlier_cap))
        .withColumn("expected", F.expr("avg(if(age > 0, demand, null))").over(by_atm))
    )
    observed = _historical_sum("demand")
    expected = _historical_sum("expected")

    fitted = features
    for effect in _CALENDAR_EFFECTS:
        # Safe to broadcast: each calendar effect has at most twelve distinct values.
        factors = broadcast(
            features.groupBy(effect).agg(
                _smoothed_ratio(observed, expected).alias("factor")
            )
        )
        fitted = (
            fitted.join(factors, effect)
            .withColumn("expected", F.expr("expected * factor"))
            .drop("factor")
        )

    decay = f"pow(0.5, age / {_LEVEL_HALF_LIFE_DAYS})"
    level = _historical_sum(f"{decay} * demand").over(by_atm) / _historical_sum(
        f"{decay} * expected"
    ).over(by_atm)
    weekly_seasonality = _smoothed_ratio(
        observed.over(by_atm_weekday), expected.over(by_atm_weekday)
    )
    baseline = (
        _historical_sum(f"if(age <= {BASELINE_DAYS}, actual_count, 0)").over(by_atm)
        / BASELINE_DAYS
    )
    return (
        fitted.withColumns(
            {
                "baseline": baseline,
                "forecast": col("expected") * level * weekly_seasonality,
            }
        )
        .filter("age <= 0")
        .selectExpr(
            "location_id",
            "day AS forecast_date",
            "actual_count",
            "baseline",
            "forecast",
        )
    )


def _historical_sum(expr: str) -> Column:
    """Sum `expr` over historical rows only, to prevent data leakage from the forecast period."""
    return F.expr(f"sum(if(age > 0, {expr}, 0))")


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + _PRIOR_WITHDRAWALS) / (expected + _PRIOR_WITHDRAWALS)
