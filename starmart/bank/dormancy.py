"""Predict which active accounts will have no transactions in the next half-year."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, months_between

from starmart.bank.ledger import deduplicate_transactions
from starmart.functions.time import period_end
from starmart.session import materialize

# Point-in-time features, computed at the end of each half-year in which the account was active.
FEATURES = {
    "volume": "ln(recent_transactions)",
    "late_volume": "log1p(last_quarter_transactions)",
    "earlier_volume": "log1p(earlier_transactions / greatest(earlier_halves, 1))",
    "is_new": "double(earlier_halves = 0)",
    "silence": "sqrt(idle_days)",
    # Expected transaction count over the inactive days, based on the account's prior transaction rate.
    "missed_transactions": "log1p(idle_days * recent_transactions / (185 - idle_days))",
}


def half_year_activity(ledger: DataFrame) -> DataFrame:
    """Aggregate transactions by account and half-year. Only the `went_dormant` label uses data after `half_end`."""
    window = Window.partitionBy("account_id").orderBy("half_end")
    return (
        deduplicate_transactions(ledger, "date(transaction_date) AS day")
        .withColumn("half_end", period_end("day", "half"))
        .groupBy("account_id", "half_end")
        .agg(
            expr("count(*) AS recent_transactions"),
            expr(
                "count_if(quarter(day) = quarter(half_end)) AS last_quarter_transactions"
            ),
            expr("datediff(half_end, max(day)) AS idle_days"),
        )
        .withColumns(
            {
                "earlier_transactions": F.sum("recent_transactions").over(window)
                - col("recent_transactions"),
                "earlier_halves": months_between(
                    "half_end", F.min("half_end").over(window)
                )
                / 6,
                "went_dormant": ~lead("half_end")
                .over(window)
                .eqNullSafe(expr("last_day(add_months(half_end, 6))")),
            }
        )
    )


def score_dormancy(ledger: DataFrame, half_end: date) -> DataFrame:
    """Predict the dormancy `probability` of each account active in the half-year ending on `half_end`.

    Trains a logistic regression on all earlier half-years, whose labels are known by that date. `went_dormant`
    holds the actual outcome, to the extent the ledger covers it, and does not affect the score.
    """
    activity = materialize(
        half_year_activity(ledger).filter(f"half_end <= date '{half_end}'")
    )
    features = activity.withColumns(
        {name: expr(formula) for name, formula in FEATURES.items()}
    )
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(features)
    training_set = examples.filter(f"half_end < date '{half_end}'").withColumn(
        "label", expr("double(went_dormant)")
    )
    scoring_set = examples.filter(f"half_end = date '{half_end}'")

    n_train, n_dormant = training_set.selectExpr(
        "count(*)", "count_if(went_dormant)"
    ).first()
    if 0 < n_dormant < n_train:
        # Regularization is equivalent to a few examples: it stabilizes small training sets and diminishes on large ones.
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=1 / min(n_dormant, n_train - n_dormant),
            tol=1e-3,
            predictionCol="probability",
        )
        scored = regression.fit(training_set).transform(scoring_set)
    else:
        scored = scoring_set.withColumn(
            "probability", lit((n_dormant + 1) / (n_train + 2))
        )
    return scored.select(
        "account_id", "recent_transactions", "idle_days", "went_dormant", "probability"
    )
