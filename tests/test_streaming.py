"""Streaming tests that deliver edge-case data out of order and fail once after a batch is written but not committed."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.bank.locations import read_atm_locations
from starmart.cli import main
from starmart.definitions import read_sql_definition
from starmart.orders.stock_items import with_photo_size
from starmart.orders.tables import CURRENT_ORDERS, STOCK_ITEM_HISTORY
from starmart.sources.raw import SCHEMAS, Sources
from starmart.sources.warehouse import periods_from
from starmart.streaming import arrivals, ledger, orders
from starmart.streaming.journals import Journal, SeenTransactions
from tests.support import (
    make_arrow_table,
    assert_same_table,
    parse_ts,
    make_df,
    sort_rows,
    corrupt_files,
    collect_sorted,
    run_sql,
)

NUM_BATCHES = 3


@pytest.fixture
def sources(spark, odd_dir):
    return Sources(spark, odd_dir)


@pytest.fixture
def interrupted(spark, odd_dir, warehouse, tmp_path, monkeypatch):
    """Provide a helper that runs a job until its second batch fails and returns a function to resume it."""
    failed_batches = []

    def build_failing_writer(stream, into, job, load):
        def load_and_fail_once(batch_df, batch_id):
            assert (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            load(batch_df, batch_id)
            if batch_id == 1 and not failed_batches:
                failed_batches.append(batch_id)
                raise ConnectionError("lost before the commit")

        return arrivals.batch_writer(stream, into, job, load_and_fail_once)

    def run_until_failure(table, job, *lookups):
        for module in (ledger, orders):
            monkeypatch.setattr(module, "batch_writer", build_failing_writer)
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                rows.take(list(range(batch_id, rows.num_rows, NUM_BATCHES))),
                input_dir / f"{batch_id}.parquet",
            )

        def resume():
            stream = arrivals.read_source_stream(
                spark, table, str(input_dir), files_per_batch=1
            )
            options = {"ids_by": "year"} if table == "ledger" else {}
            job(stream, *lookups, warehouse, **options).trigger(
                availableNow=True
            ).start().awaitTermination()

        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            resume()
        return resume

    return run_until_failure


@pytest.fixture
def replay(interrupted):
    return lambda *job_args: interrupted(*job_args)()


@pytest.fixture(scope="module")
def withdrawals(odd_dir):
    base_query = f"FROM ({read_sql_definition('usable_transactions')}) LEFT JOIN bank_accounts USING (account_id)"
    return run_sql(
        odd_dir,
        f"{base_query} WHERE is_atm AND amount < 0 ORDER BY account_id, transaction_date",
    ).to_pylist()


def test_ingest_stores_each_transaction_once(replay, sources, warehouse):
    replay("ledger", ledger.ingest_ledger, sources["bank_accounts"])
    account_ids = {
        account_id
        for (account_id,) in collect_sorted(sources["bank_accounts"], "account_id")
    }
    expected = sort_rows(
        (
            *row,
            (
                "incomplete"
                if None in row[1:4]
                else "loaded" if row[1] in account_ids else "unknown_account"
            ),
        )
        for row in set(collect_sorted(sources["ledger"]))
    )
    clean_df, quarantined_df = (
        Journal(warehouse, spec).read()
        for spec in (ledger.CLEAN_LEDGER, ledger.LEDGER_QUARANTINE)
    )
    assert collect_sorted(clean_df.drop("batch")) == [
        row for row in expected if row[-1] == "loaded"
    ]
    assert collect_sorted(quarantined_df.drop("batch")) == [
        row for row in expected if row[-1] != "loaded"
    ]
    assert sum(
        row.row_count for row in ledger.compute_ingest_totals(warehouse).collect()
    ) == len(expected)


def test_streaming_snapshot_matches_batch_snapshot(replay, sources, warehouse):
    replay("ledger", ledger.maintain_snapshot, read_atm_locations(sources))
    snapshot_df = (
        warehouse.table(ledger.LIVE_SNAPSHOT)
        .read()
        .drop("changed_in_load", "next_date_key")
    )
    assert_same_table(
        snapshot_df.toArrow(),
        run_sql(sources.folder, read_sql_definition("account_monthly_snapshot")),
    )


def test_hourly_totals_aggregate_late_withdrawals_by_event_time(
    replay, sources, warehouse, withdrawals
):
    replay(
        "ledger",
        ledger.maintain_atm_hours,
        sources["bank_accounts"],
        read_atm_locations(sources),
    )
    hourly_groups = defaultdict(list)
    for row in withdrawals:
        hour = row["transaction_date"].replace(minute=0, second=0, microsecond=0)
        is_late = row["posted_at"] - row["transaction_date"] > timedelta(minutes=5)
        hourly_groups[row["location_id"], row["currency_id"], hour].append(
            (1, row["amount"], is_late)
        )
    expected = sort_rows(
        (*key, *map(sum, zip(*rows))) for key, rows in hourly_groups.items()
    )
    assert collect_sorted(warehouse.table(ledger.ATM_HOURS).read()) == expected


def test_late_withdrawals_extend_and_merge_sessions(
    replay, sources, warehouse, withdrawals
):
    replay("ledger", ledger.maintain_atm_sessions, read_atm_locations(sources))
    sessions = []
    for row in withdrawals:
        account_id = row["account_id"]
        event_time = row["transaction_date"]
        if (
            not sessions
            or sessions[-1][0] != account_id
            or event_time - sessions[-1][2] > timedelta(minutes=10)
        ):
            sessions.append((account_id, event_time, event_time, 0, 0))
        _, session_start, _, count, amount = sessions.pop()
        sessions.append(
            (account_id, session_start, event_time, count + 1, amount + row["amount"])
        )
    bursts = [session for session in sessions if session[3] >= 3]
    assert bursts and collect_sorted(ledger.find_withdrawal_bursts(warehouse)) == bursts
    assert collect_sorted(warehouse.table(ledger.ATM_SESSIONS).read()) == sessions


def test_late_versions_split_validity_periods_and_preserve_surrogate_keys(
    interrupted, odd_dir, warehouse
):
    def read_keys():
        return set(
            collect_sorted(
                warehouse.table(STOCK_ITEM_HISTORY).read(),
                "stock_item_key",
                "stock_item_id",
                "valid_from",
            )
        )

    resume = interrupted("stock_item_versions", orders.maintain_item_history)
    keys_before_resume = read_keys()
    resume()
    history = (
        with_photo_size(warehouse.table(STOCK_ITEM_HISTORY).read())
        .drop("stock_item_key")
        .toArrow()
    )
    valid_to_expr = "lead(valid_from) OVER (PARTITION BY stock_item_id ORDER BY valid_from) AS valid_to"
    assert_same_table(
        history,
        run_sql(
            odd_dir,
            f"SELECT *, {valid_to_expr} FROM ({read_sql_definition('item_versions')})",
        ),
    )
    assert keys_before_resume < read_keys()
    assert sorted(key for key, *_ in read_keys()) == list(
        range(1, history.num_rows + 1)
    )


def test_orders_keep_latest_revision_regardless_of_arrival_order(
    replay, sources, warehouse
):
    replay("order_lines", orders.maintain_current_orders)
    latest_filter = "QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY order_id)"
    expected = run_sql(
        sources.folder,
        f"FROM ({read_sql_definition('order_lines_with_totals')}) {latest_filter}",
    )
    assert_same_table(warehouse.table(CURRENT_ORDERS).read().toArrow(), expected)
    rejected_df = sources["order_lines"].filter(
        "order_id IS NULL OR last_modified_when IS NULL"
    )
    assert collect_sorted(
        Journal(warehouse, orders.ORDER_QUARANTINE).read(), *rejected_df.columns
    ) == collect_sorted(rejected_df)


def test_batch_without_withdrawals_leaves_hourly_totals_empty(
    odd_dir, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    deposits = pq.read_table(
        f"{odd_dir}/ledger.parquet", filters=[("amount", ">", Decimal(0))]
    )
    pq.write_table(deposits, input_dir / "deposits.parquet")
    main(
        [
            "stream",
            "atm-hours",
            "--source",
            odd_dir,
            "--warehouse",
            warehouse.root,
            "--inbox",
            str(input_dir),
        ]
    )
    assert warehouse.table(ledger.ATM_HOURS).read().isEmpty()


def test_detects_year_old_duplicate_using_only_its_posting_day_partition(
    spark, warehouse
):
    def make_ledger_df(*rows: tuple[int, str]):
        return make_df(
            spark,
            "ledger",
            [
                {"transaction_id": txn_id, "posted_at": parse_ts(day)}
                for txn_id, day in rows
            ],
        )

    seen = SeenTransactions(warehouse, "test", "day")
    seen.admit(
        make_ledger_df(
            (900, "2023-03-01"),
            (5, "2023-03-02"),
            (400, "2023-09-09"),
            (7, "2024-02-29"),
        ),
        batch=0,
    )
    assert corrupt_files(warehouse.root, "posted_day=*", but="2023-03-01") == 3
    for _ in range(2):
        new_df = seen.admit(
            make_ledger_df(
                (900, "2023-03-01"), *[(1, "2024-03-01")] * 2, (6, "2023-03-01")
            ),
            batch=1,
        )
        assert collect_sorted(new_df, "transaction_id") == [(1,), (6,)]
    with pytest.raises(ValueError, match="month"):
        SeenTransactions(warehouse, "test", "month")


@pytest.mark.parametrize(
    ("stream", "spec", "column", "expected"),
    [
        ("account-snapshot", ledger.LIVE_SNAPSHOT, "current_balance", [-4, -3]),
        ("atm-hours", ledger.ATM_HOURS, "withdrawal_count", [1]),
        ("atm-sessions", ledger.ATM_SESSIONS, "withdrawal_count", [1]),
    ],
)
def test_batch_does_not_read_earlier_month_partitions(
    odd_dir, warehouse, tmp_path, stream, spec, column, expected
):
    def ingest_batch(*days: str) -> None:
        rows = [
            (parse_ts(day).toordinal(), 1, parse_ts(day), Decimal(-1), 1, parse_ts(day))
            for day in days
        ]
        pq.write_table(
            make_arrow_table(SCHEMAS["ledger"], rows), input_dir / f"{days[0]}.parquet"
        )
        main(
            [
                "stream",
                stream,
                "--source",
                odd_dir,
                "--warehouse",
                warehouse.root,
                "--inbox",
                str(input_dir),
            ]
        )

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    ingest_batch("2022-01-05", "2022-02-05", "2022-06-05")
    assert corrupt_files(warehouse.root, "_period=2022*") >= 2
    ingest_batch("2024-03-05")
    assert collect_sorted(
        warehouse.table(spec).read(periods_from(202403)), column
    ) == list(zip(expected))
