import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    cume_dist,
    desc,
    ntile,
    rank,
    row_number,
    spark_partition_id,
)

from starmart.operators.numbering import (
    number_rows,
    with_cumulative_share,
    with_descending_rank,
    with_ntile,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def scores(strained):
    """Return skewed scores: two thirds of the rows have a null team, and half of all rows share one score."""
    return strained.range(200).selectExpr(
        "id",
        "if(id % 3 = 0, id % 7, null) AS team",
        "if(id % 2 = 0, 5, nullif(id * 37 % 23, 0)) AS score",
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(scores, partitions):
    order_by = [desc("score"), "id"]
    numbered, count = number_rows(
        scores.repartition(partitions), "n", order_by, start=2**40
    )
    expected = scores.withColumn(
        "n", row_number().over(Window.orderBy(*order_by)) + (2**40 - 1)
    )
    assert count == 200
    assert collect_sorted(numbered) == collect_sorted(expected)
    assert numbered.select(spark_partition_id()).distinct().count() > 1


def test_number_rows_handles_empty_input(scores):
    numbered, count = number_rows(scores.filter("id < 0"), "n", ["id"])
    assert (numbered.collect(), count) == ([], 0)


@pytest.mark.parametrize(
    ("rows", "sizes"), [(23, [3] * 3 + [2] * 7), (7, [1] * 7), (20, [2] * 10)]
)
def test_ntile_sizes_differ_by_at_most_one_with_larger_tiles_first(
    strained, rows, sizes
):
    tiles = collect_sorted(with_ntile(strained.range(rows), "tile", 10, ["id"]))
    assert [tile for _, tile in tiles] == [
        tile for tile, size in enumerate(sizes, 1) for _ in range(size)
    ]


def test_ntile_rejects_zero_tiles(scores):
    with pytest.raises(ValueError):
        with_ntile(scores, "tile", 0, ["id"])


def test_grouped_rankings_match_window_functions(scores):
    window = Window.partitionBy("team")
    for actual, window_function in [
        (
            with_ntile(scores, "x", 12, ["score", "id"], ["team"]),
            ntile(12).over(window.orderBy("score", "id")),
        ),
        (
            with_descending_rank(scores, "x", "score", "id", ["team"]),
            rank().over(window.orderBy(desc("score"))),
        ),
        (
            with_cumulative_share(scores, "x", "score", "id", ["team"]),
            cume_dist().over(window.orderBy("score")),
        ),
    ]:
        assert collect_sorted(actual) == collect_sorted(
            scores.withColumn("x", window_function)
        )
