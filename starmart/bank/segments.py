"""Behavioural account segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starmart.bank.ledger import deduplicate_transactions, with_atm_flag
from starmart.session import materialize

FEATURES = ["activity", "inflow_share", "atm_share"]


def build_account_features(ledger: DataFrame, atms: DataFrame) -> DataFrame:
    """Compute each account's log transaction count, inflow share and ATM withdrawal share from non-zero transactions."""
    transactions = with_atm_flag(ledger.filter("amount != 0"), atms)
    return (
        deduplicate_transactions(
            transactions,
            "amount > 0 AS is_inflow",
            "amount < 0 AND is_atm AS is_withdrawal",
        )
        .groupBy("account_id")
        .agg(
            expr("ln(count(*)) AS activity"),
            expr("count_if(is_inflow) / count(*) AS inflow_share"),
            expr("count_if(is_withdrawal) / count(*) AS atm_share"),
        )
    )


def with_segments(
    account_features: DataFrame, segment_count: int, seed: int
) -> DataFrame:
    """Fit k-means on the standardized features of all accounts and add a 1-based `segment` column."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        materialize(account_features)
    )
    if assembled.isEmpty():
        return account_features.withColumn("segment", lit(1))
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(k=segment_count, seed=seed, maxIter=100, tol=0.005).fit(scaled)
    return model.transform(scaled).selectExpr(
        *account_features.columns, "prediction + 1 AS segment"
    )
