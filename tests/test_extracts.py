from datetime import date
from decimal import Decimal

from starmart.orders.tables import ORDER_EXTRACT
from starmart.sources.extracts import land_extract, write_extract
from starmart.sources.raw import Sources
from starmart.sources.warehouse import TableSpec, Warehouse
from tests.support import parse_ts, collect_sorted


def test_extract_round_trip_preserves_all_values(strained, odd_dir, tmp_path):
    lines = Sources(strained, odd_dir)["order_lines"]
    warehouse = Warehouse.scratch(strained)
    write_extract(lines, str(tmp_path / "extract"))
    assert collect_sorted(
        land_extract(warehouse, ORDER_EXTRACT, str(tmp_path / "extract"))
    ) == collect_sorted(lines)
    assert warehouse.quarantine(ORDER_EXTRACT).read().isEmpty()


def test_invalid_records_are_quarantined_with_raw_values(warehouse, tmp_path):
    spec = TableSpec(
        "integration/payments",
        "id int NOT NULL, amount decimal(5,2), due date, seen timestamp_ntz",
    )
    # Synthetic records; all but the first two are intentionally malformed.
    (tmp_path / "payments.csv").write_text(
        "1,1.50,2024-02-29,2024-03-10 02:30:00.000001\n"
        "2,-3,,\n"
        "3-,1000.00,,\n"
        "4,1.005,2024,\n"
        '5,"",2023-02-29,2024-01-01 00:00:00+02:00\n'
        "6,1\n"
        "7,1,,,surplus\n"
        ",1,,\n"
    )
    assert collect_sorted(
        land_extract(warehouse, spec, str(tmp_path / "payments.csv"))
    ) == [
        (1, Decimal("1.50"), date(2024, 2, 29), parse_ts("2024-03-10 02:30:00.000001")),
        (2, Decimal(-3), None, None),
    ]
    assert collect_sorted(
        warehouse.quarantine(spec).read(),
        "id",
        "amount",
        "raw_record",
        "reject_reasons",
    ) == [
        (None, "1", None, "id:missing"),
        ("3-", "1000.00", None, "id:wrong_type,amount:wrong_type"),
        ("4", "1.005", None, "amount:wrong_type,due:wrong_type"),
        ("5", "", None, "amount:wrong_type,due:wrong_type,seen:wrong_type"),
        ("6", "1", "6,1", "record:wrong_field_count"),
        ("7", "1", "7,1,,,surplus", "record:wrong_field_count"),
    ]
