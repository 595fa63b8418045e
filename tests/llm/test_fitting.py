from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm.fitting import stratified_sample, count_by_class, minimize
from tests.support import collect_sorted


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    def collect_sample(num_partitions: int) -> list[tuple]:
        label_expr = "CASE WHEN id < 20 THEN 'rare' WHEN id < 3000 THEN 'some' WHEN id < 19000 THEN 'many' END AS label"
        df = spark.range(20_000, numPartitions=num_partitions).selectExpr(
            "id", label_expr
        )
        return collect_sorted(
            stratified_sample(
                df, "id", col("label"), count_by_class(df, col("label")), 620
            )
        )

    sample = collect_sample(2)
    class_counts = Counter(label for _, label in sample)
    assert sample == collect_sample(7) and len(sample) <= 620
    assert class_counts == pytest.approx(
        {"rare": 20, "some": 300, "many": 300}, rel=0.2
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(8)
    )
    assert solution == pytest.approx(optimum, abs=0.01)
