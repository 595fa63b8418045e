"""Ledger streaming jobs: validated ingestion, monthly balances, hourly ATM outflow and withdrawal sessions.

Each job deduplicates transactions with `SeenTransactions`; `ids_by` sets the period its IDs are partitioned by.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from starmart.bank.ledger import (
    MONTH_END,
    filter_valid_rows,
    with_atm_flag,
    filter_atm_withdrawals,
)
from starmart.bank.snapshot import aggregate_flows_by_month, merge_months
from starmart.functions.money import type_preserving_sums
from starmart.functions.time import hour_start, year_month
from starmart.operators.joins import join_null_safe, join_salted, match_on_condition
from starmart.operators.reshape import union_by_name
from starmart.operators.sessions import merge_sessions
from starmart.session import materialize_as_table, run_concurrently
from starmart.sources.raw import SCHEMAS
from starmart.sources.warehouse import TableSpec, Warehouse, periods_from
from starmart.streaming.arrivals import batch_writer
from starmart.streaming.journals import Journal, SeenTransactions

CLEAN_LEDGER = TableSpec(
    "integration/clean_ledger", f"{SCHEMAS['ledger']}, status string"
)
LEDGER_QUARANTINE = TableSpec("quarantine/clean_ledger", CLEAN_LEDGER.columns)

LIVE_SNAPSHOT = TableSpec(
    "fact/live_account_snapshot",
    """account_id bigint, date_key date, current_balance decimal(28,2),
    inflow_transactions_quantity bigint, inflow_amount decimal(28,2),
    outflow_transactions_quantity bigint, outflow_amount decimal(28,2),
    outflow_transactions_quantity_atm bigint, outflow_amount_atm decimal(28,2), changed_in_load bigint,
    next_date_key date""",
    period=year_month("next_date_key"),
)

ATM_HOURS = TableSpec(
    "fact/atm_hours",
    """location_id bigint, currency_id bigint, hour_start timestamp_ntz, withdrawal_count bigint,
    outflow_amount decimal(28,2), late_count bigint""",
    period=year_month("hour_start"),
)

ATM_SESSIONS = TableSpec(
    "fact/atm_sessions",
    """account_id bigint, first_time timestamp_ntz, last_time timestamp_ntz, withdrawal_count bigint,
    outflow_amount decimal(28,2)""",
    period=year_month("last_time"),
)


def ingest_ledger(
    ledger: DataFrame, accounts: DataFrame, warehouse: Warehouse, ids_by: str = "day"
) -> DataStreamWriter:
    """Write deduplicated transactions to `CLEAN_LEDGER`, or to `LEDGER_QUARANTINE` with a rejection reason."""
    seen_ids = SeenTransactions(warehouse, CLEAN_LEDGER.name, ids_by)
    clean_ledger = Journal(warehouse, CLEAN_LEDGER)
    quarantine = Journal(warehouse, LEDGER_QUARANTINE)
    status_expr = """
        CASE WHEN account_id IS NULL OR transaction_date IS NULL OR amount IS NULL THEN 'incomplete'
             WHEN is_known THEN 'loaded'
             ELSE 'unknown_account' END AS status"""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookup_df = accounts.selectExpr("account_id", "true AS is_known")
        validated_df = join_salted(
            seen_ids.admit(batch_df, batch_id), lookup_df, ["account_id"], "left"
        ).selectExpr("*", status_expr)
        run_concurrently(
            warehouse.spark,
            lambda: clean_ledger.add(
                validated_df.filter("status = 'loaded'"), batch_id
            ),
            lambda: quarantine.add(
                validated_df.filter("status != 'loaded'").hint("rebalance"), batch_id
            ),
        )

    return batch_writer(ledger, warehouse, CLEAN_LEDGER.name, process_batch)


def compute_ingest_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for clean and quarantined transactions by posting date and status."""
    ingested_df = union_by_name(
        Journal(warehouse, spec).read() for spec in (CLEAN_LEDGER, LEDGER_QUARANTINE)
    )
    return ingested_df.groupBy(expr("date(posted_at) AS posted_date"), "status").agg(
        expr("count(*) AS row_count"),
        expr("min(transaction_id) AS min_transaction_id"),
        expr("max(transaction_id) AS max_transaction_id"),
        expr("nvl(sum(amount), 0) AS control_total"),
    )


def maintain_snapshot(
    ledger: DataFrame, atms: DataFrame, warehouse: Warehouse, ids_by: str = "day"
) -> DataStreamWriter:
    """Incrementally maintain `LIVE_SNAPSHOT`, the monthly snapshot of all transactions received so far."""
    seen_ids = SeenTransactions(warehouse, LIVE_SNAPSHOT.name, ids_by)
    snapshot_table = warehouse.table(LIVE_SNAPSHOT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = with_atm_flag(
            seen_ids.admit(filter_valid_rows(batch_df), batch_id), atms
        ).selectExpr("*", MONTH_END)
        merge_months(
            snapshot_table,
            materialize_as_table(aggregate_flows_by_month(new_df)),
            load=batch_id,
            batch=batch_id,
        )

    return batch_writer(ledger, warehouse, LIVE_SNAPSHOT.name, process_batch)


def maintain_atm_hours(
    ledger: DataFrame,
    accounts: DataFrame,
    atms: DataFrame,
    warehouse: Warehouse,
    late: timedelta = timedelta(minutes=5),
    ids_by: str = "day",
) -> DataStreamWriter:
    """Maintain `ATM_HOURS`: withdrawal totals per ATM, currency and hour, and the count of those posted `late`."""
    seen_ids = SeenTransactions(warehouse, ATM_HOURS.name, ids_by)
    hourly_table = warehouse.table(ATM_HOURS)
    key_cols = ["location_id", "currency_id", "hour_start"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        withdrawals_df = seen_ids.admit(
            filter_atm_withdrawals(filter_valid_rows(batch_df), atms), batch_id
        )
        updates_df = materialize_as_table(
            join_salted(
                withdrawals_df,
                accounts.select("account_id", "currency_id"),
                ["account_id"],
                "left",
            )
            .withColumn("hour_start", hour_start("transaction_date"))
            .groupBy(*key_cols)
            .agg(
                expr("count(*) AS withdrawal_count"),
                expr("sum(amount) AS outflow_amount"),
                count_if(col("posted_at") > col("transaction_date") + lit(late)).alias(
                    "late_count"
                ),
            )
        )
        sum_exprs = type_preserving_sums(
            updates_df, "withdrawal_count", "outflow_amount", "late_count"
        )
        hourly_table.merge(
            lambda target_df, how: join_null_safe(
                target_df, updates_df.select(*key_cols), key_cols, how
            ),
            lambda matched_df: matched_df.unionByName(updates_df)
            .groupBy(*key_cols)
            .agg(*sum_exprs),
            hourly_table.periods_of(updates_df),
            batch_id,
        )

    return batch_writer(ledger, warehouse, ATM_HOURS.name, process_batch)


def maintain_atm_sessions(
    ledger: DataFrame,
    atms: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = timedelta(minutes=10),
    ids_by: str = "day",
) -> DataStreamWriter:
    """Maintain `ATM_SESSIONS` by grouping each account's withdrawals at most `gap` apart into sessions.

    Single-withdrawal sessions are stored too, since a late withdrawal can extend one or merge it with another.
    """
    seen_ids = SeenTransactions(warehouse, ATM_SESSIONS.name, ids_by)
    sessions_table = warehouse.table(ATM_SESSIONS)
    sum_cols = ["withdrawal_count", "outflow_amount"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = seen_ids.admit(
            filter_atm_withdrawals(filter_valid_rows(batch_df), atms), batch_id
        ).selectExpr(
            "account_id",
            "transaction_date AS first_time",
            "transaction_date AS last_time",
            "1L AS withdrawal_count",
            "amount AS outflow_amount",
        )
        time_bounds_df = updates_df.groupBy(expr("account_id AS _account")).agg(
            (F.min("first_time") - lit(gap)).alias("_from"),
            (F.max("last_time") + lit(gap)).alias("_to"),
        )
        start_period = time_bounds_df.agg(expr(f"min({year_month('_from')})")).first()[
            0
        ]
        sessions_table.merge(
            match_on_condition(
                "account_id = _account AND last_time >= _from AND first_time <= _to",
                time_bounds_df,
            ),
            lambda matched_df: merge_sessions(
                matched_df.unionByName(updates_df), "account_id", gap, sum_cols
            ),
            periods_from(start_period),
            batch_id,
        )

    return batch_writer(ledger, warehouse, ATM_SESSIONS.name, process_batch)


def find_withdrawal_bursts(warehouse: Warehouse, min_withdrawals: int = 3) -> DataFrame:
    """Return the stored sessions with at least `min_withdrawals` withdrawals."""
    return (
        warehouse.table(ATM_SESSIONS)
        .read()
        .filter(f"withdrawal_count >= {min_withdrawals}")
    )
