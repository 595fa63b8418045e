"""Validate approximate aggregations and samples against exact results."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from starmart.bank import controls
from starmart.bank.queries import ledger_audit_sample
from starmart.definitions import read_sql_definition
from starmart.quality.profile import find_heavy_hitters
from starmart.quality.queries import (
    JOIN_KEYS,
    PROFILED_TABLES,
    approx_busiest_keys,
    approx_source_profile,
)
from starmart.sources.raw import Sources
from tests.support import sort_rows, collect_sorted, run_sql

KNOWN_TRANSACTIONS_SQL = f"({read_sql_definition('usable_transactions')}) JOIN bank_accounts USING (account_id)"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_payments(spark):
    """Return payments with unique accounts and amounts (0.01 to 4000.00), far exceeding a sketch's capacity."""
    return spark.range(400_000).selectExpr(
        "id AS transaction_id",
        "id AS account_id",
        "make_timestamp_ntz(2024, int(id % 12) + 1, 1, 0, 0, 0) AS transaction_date",
        "cast((id * 7919 % 400000 + 1) * -0.01 AS decimal(18,2)) AS amount",
        "1L AS location_id",
    )


def test_busiest_keys_match_exact_counts_at_one_percent_threshold(spark, source_dir):
    expected = []
    for table, columns in JOIN_KEYS.items():
        for column in columns:
            counts = Counter(
                run_sql(source_dir, f"FROM {table}")[column].drop_null().to_pylist()
            )
            total = counts.total()
            expected += [
                (table, column, key, count, total)
                for key, count in counts.items()
                if 100 * count >= total
            ]
    assert collect_sorted(approx_busiest_keys(spark, source_dir)) == sort_rows(expected)


def test_finds_heavy_hitter_among_rare_values_and_nulls(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 2 = 1 THEN null WHEN id % 200 = 0 THEN -1 ELSE id END AS x"
    )
    assert collect_sorted(find_heavy_hitters(df, "x", 0.01)) == [(-1, 1000, 100_000)]


def test_profile_is_exact_except_for_distinct_counts(spark, source_dir):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted(approx_source_profile(spark, source_dir))
    }
    for table in PROFILED_TABLES:
        for column, values in run_sql(source_dir, f"FROM {table}").to_pydict().items():
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            distinct_count = pytest.approx(len(set(values) - {None}), rel=0.05)
            assert profile.pop((table, column)) == (
                len(values),
                values.count(None),
                max_length,
                distinct_count,
            )
    assert not profile


def test_audit_sample_is_uniform_within_each_stratum(spark, source_dir):
    columns = (
        "currency_id, year(day), transaction_id, account_id, transaction_date, amount"
    )
    strata = defaultdict(list)
    sampled = defaultdict(list)
    for row in collect_sorted(
        run_sql(source_dir, f"SELECT {columns} FROM {KNOWN_TRANSACTIONS_SQL}")
    ):
        strata[row[:2]].append(row[2:])
    for currency, year, draw, stratum_size, *transaction in collect_sorted(
        ledger_audit_sample(spark, source_dir)
    ):
        sampled[currency, year].append(strata[currency, year].index(tuple(transaction)))
        assert (draw, stratum_size) == (
            len(sampled[currency, year]),
            len(strata[currency, year]),
        )
    for stratum, population in strata.items():
        assert sampled[stratum] == sorted(set(sampled[stratum])) and len(
            sampled[stratum]
        ) == min(50, len(population))
    positions = [
        (index + 0.5) / len(strata[stratum])
        for stratum, indexes in sampled.items()
        for index in indexes
    ]
    assert mean(positions) == pytest.approx(0.5, abs=1.2 / len(positions) ** 0.5)


def test_audit_sample_depends_on_seed_not_partitioning(spark, odd_dir):
    ledger, accounts = (
        Sources(spark, odd_dir)[table] for table in ("ledger", "bank_accounts")
    )
    sample = collect_sorted(controls.audit_sample(ledger, accounts, 5, seed=1))
    assert sample == collect_sorted(
        controls.audit_sample(ledger.repartition(5), accounts, 5, seed=1)
    )
    assert sample != collect_sorted(controls.audit_sample(ledger, accounts, 5, seed=2))
