import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.operators.integrity import IntegrityError, require_primary_key
from starmart.operators.joins import match_on_keys
from starmart.operators.keyed_loads import (
    append_with_surrogate_keys,
    append_new_members,
    delete_rows,
    full_load,
    truncate,
)
from starmart.session import (
    get_checkpoint_dir,
    materialize_as_table,
    passing_steps,
    run_concurrently,
)
from starmart.sources.warehouse import TableSpec, Warehouse, periods_from
from tests.support import make_df, sort_rows, corrupt_files, collect_sorted

PRICES_SPEC = TableSpec("fact/prices", "id bigint, price int", period="id div 10")
COLORS_SPEC = TableSpec(
    "dimension/colors",
    "key bigint, name varchar(4) NOT NULL, shade smallint",
    "key",
    ("name",),
)


@pytest.fixture
def prices(spark):
    return lambda *rows: make_df(spark, PRICES_SPEC.columns, rows).coalesce(1)


def read_table_rows(warehouse, spec=PRICES_SPEC):
    return collect_sorted(warehouse.table(spec).read())


def test_table_starts_empty_and_replace_overwrites_rows(warehouse, prices):
    table = warehouse.table(PRICES_SPEC)
    assert (
        table.read().dtypes == [("id", "bigint"), ("price", "int")]
        and read_table_rows(warehouse) == []
    )
    previous_df = table.replace(prices((1, 10)))
    table.replace(
        table.read().selectExpr("price + 1 AS price", "id", "'ignored' AS extra")
    )
    assert read_table_rows(warehouse) == [(1, 11)]
    assert collect_sorted(previous_df) == [(1, 10)]


def test_failed_write_or_audit_leaves_table_unchanged(warehouse, prices):
    table = warehouse.table(PRICES_SPEC)
    table.replace(prices((1, 10)))
    with pytest.raises(Exception, match="broken source"):
        table.replace(
            prices((2, 20)).selectExpr(
                "id", "if(id = 2, raise_error('broken source'), price) AS price"
            )
        )
    with pytest.raises(IntegrityError, match="primary key"):
        table.append(prices((1, 30)), audit=lambda df: require_primary_key(df, ["id"]))
    assert read_table_rows(warehouse) == collect_sorted(table.read()) == [(1, 10)]


def test_batch_replay_is_idempotent(warehouse, prices):
    def double_prices(df):
        return df.selectExpr("id", "price * 2 AS price")

    for batch_id in (0, 1, 1):
        warehouse.table(PRICES_SPEC).append(prices((batch_id, 10)), batch_id)
    for _ in range(2):
        warehouse.table(PRICES_SPEC).merge(
            match_on_keys(["id"], prices((1, 0))), double_prices, batch=2
        )
    with pytest.raises(ValueError, match="progress"):
        warehouse.table(PRICES_SPEC).append(prices((0, 10)), batch=0)
    assert read_table_rows(warehouse) == [(0, 10), (1, 20)]


def test_batch_can_be_replayed_after_other_appends(warehouse, prices):
    table = warehouse.table(PRICES_SPEC)
    table.append(prices((1, 10)), batch=7)
    table.append(prices((2, 20)))
    table.append(prices((1, 11)), batch=7)
    assert read_table_rows(warehouse) == [(1, 11), (2, 20)]


def test_merge_rewrites_only_partitions_with_changed_rows(warehouse, prices):
    table = warehouse.table(PRICES_SPEC)
    unchanged_rows = [(None, 1), *((n, 1) for n in range(10, 70, 10))]
    unaffected_files = table.append(prices(*unchanged_rows)).inputFiles()
    affected_files = table.append(prices((3, 30), (3, 31), (4, 40))).inputFiles()
    changes_df = prices((3, 33), (5, 50), (11, 2))
    table.merge(match_on_keys(["id"], changes_df.select("id")), lambda df: changes_df)
    assert read_table_rows(warehouse) == sort_rows(
        [(3, 33), (4, 40), (5, 50), (11, 2), *unchanged_rows]
    )
    current_files = set(table.read().inputFiles())
    assert current_files >= set(unaffected_files) and current_files.isdisjoint(
        affected_files
    )


def test_merge_scans_only_requested_partitions(warehouse, prices):
    table = warehouse.table(PRICES_SPEC)
    table.replace(prices((1, 1), (11, 1), (21, 1), (None, 1)))
    assert corrupt_files(warehouse.root, "_period=0") == 1
    table.merge(
        match_on_keys(["id"], prices((11, 0))),
        lambda df: prices((11, 2)),
        periods_from(1),
    )
    assert collect_sorted(table.read(periods_from(1))) == [(None, 1), (11, 2), (21, 1)]


def test_multi_table_replace_is_atomic_and_warehouse_dir_is_portable(
    warehouse, prices, tmp_path
):
    warehouse.table(PRICES_SPEC).replace(prices((1, 10)))
    snapshot = warehouse.pinned()

    def load(staging: Warehouse) -> None:
        staging.table(PRICES_SPEC).replace(prices((2, 20)))
        staging.quarantine(PRICES_SPEC).replace(prices((3, 30)))
        assert read_table_rows(warehouse) == [(1, 10)]

    warehouse.replace_together([PRICES_SPEC], load)
    copy = Warehouse(
        warehouse.spark, shutil.copytree(warehouse.root, str(tmp_path / "copy"))
    )
    assert (read_table_rows(copy), read_table_rows(copy, PRICES_SPEC.quarantine)) == (
        [(2, 20)],
        [(3, 30)],
    )
    assert read_table_rows(snapshot) == [(1, 10)]


def test_conflicting_write_is_rejected(warehouse, prices):
    first_writer = warehouse.table(PRICES_SPEC)
    second_writer = warehouse.table(PRICES_SPEC)
    first_writer.append(prices((1, 10)))
    with pytest.raises(FileExistsError):
        second_writer.append(prices((2, 20)))
    assert read_table_rows(warehouse) == [(1, 10)]


def test_full_load_assigns_keys_to_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, warehouse
):
    colors = [("red", 1), ("green", 40_000), (None, 2), ("", None), ("😀😀😀😀", 3)]
    for _ in range(2):
        full_load(
            warehouse,
            COLORS_SPEC,
            make_df(spark, "name string, shade int", colors),
            ["name"],
        )
    assert read_table_rows(warehouse, COLORS_SPEC) == [
        (1, "", None),
        (2, "red", 1),
        (3, "😀😀😀😀", 3),
    ]
    assert collect_sorted(warehouse.quarantine(COLORS_SPEC).read()) == [
        (None, 2, "name:missing"),
        ("green", 40_000, "name:too_long,shade:overflow"),
    ]

    incoming_df = make_df(spark, "name string, shade int", [("red", 9), ("blue", 4)])
    assert [
        append_new_members(warehouse.table(COLORS_SPEC), incoming_df) for _ in range(2)
    ] == [1, 0]
    assert read_table_rows(warehouse, COLORS_SPEC)[1::2] == [
        (2, "red", 1),
        (4, "blue", 4),
    ]


def test_full_load_with_duplicate_business_key_is_not_published(spark, warehouse):
    with pytest.raises(IntegrityError, match="red"):
        full_load(
            warehouse,
            COLORS_SPEC,
            make_df(spark, "name string, shade int", [("red", 1), ("red", 2)]),
            ["name"],
        )
    assert read_table_rows(warehouse, COLORS_SPEC) == []


def test_surrogate_keys_continue_after_delete_and_reset_after_truncate(
    spark, warehouse
):
    colors_df = make_df(spark, "name string, shade int", [("b", 1), ("a", 1)])
    for clear_table, expected_keys in [
        (delete_rows, (1, 2)),
        (delete_rows, (3, 4)),
        (truncate, (1, 2)),
    ]:
        clear_table(warehouse.table(COLORS_SPEC))
        assert read_table_rows(warehouse, COLORS_SPEC) == []
        append_with_surrogate_keys(warehouse.table(COLORS_SPEC), colors_df, ["name"])
        assert read_table_rows(warehouse, COLORS_SPEC) == [
            (expected_keys[0], "a", 1),
            (expected_keys[1], "b", 1),
        ]


def test_scratch_warehouse_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse.scratch(spark).root


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_context_exit_deletes_only_tables_materialized_in_scope(spark):
    def materialize_table() -> Path:
        return Path(
            materialize_as_table(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )

    existing_file = materialize_table()
    with passing_steps(spark):
        scoped_files = [
            materialize_table(),
            *run_concurrently(spark, materialize_table),
        ]
        assert all(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and materialize_table().exists()
        and not any(file.parent.exists() for file in scoped_files)
    )
