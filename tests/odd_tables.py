"""Generate small source tables that cover many edge cases.

All names, ID numbers and phone numbers are synthetic, and the unusual strings are intentional.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

MICROSECOND = timedelta(microseconds=1)
MAX_AMOUNT = Decimal("9999999999999999.99")
UNKNOWN_ID = 2**40

# Month, calendar and load window boundaries, a leap day, and both DST transitions in New York.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2021-12-31",
        "2022-01-01",
        "2022-03-31",
        "2022-04-01",
        "2023-01-01",
        "2023-11-05 01:30",
        "2024-01-01",
        "2024-02-29",
        "2024-03-09 02:30",
        "2024-03-10 02:30",
        "2024-06-30 23:58:10",
        "2024-07-01",
        "2024-12-01",
        "2024-12-30 23:58:10",
        "2024-12-31",
        "2024-12-31 23:58:10",
        "2025-01-01",
        "2025-03-15",
    )
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "\\N",
    "null",
    "#note",
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    "tab\t",
    'nul\0"and\0',
    "Жук",
    "😀" * 100,
    "x" * 101,
    "long " * 2000,
]


class RandomDataGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.04 else default

    def text(self, default: str, max_length: int):
        return self.rarely(default, None, "", "😀" * max_length, "é" * max_length + " ")

    def moment(self) -> datetime:
        if self.random() < 0.4:
            return (
                self.choice(BOUNDARY_TIMESTAMPS)
                + self.choice([-1, 0, 0, 1]) * MICROSECOND
            )
        return datetime(2022, 1, 1) + timedelta(days=1096) * self.random()

    def delay(self) -> timedelta:
        grace_period = timedelta(minutes=5)
        late_delays = [
            grace_period + MICROSECOND,
            grace_period + timedelta(milliseconds=987),
            timedelta(days=200),
        ]
        return self.choice(
            [
                timedelta(0),
                timedelta(0),
                timedelta(0),
                grace_period,
                -grace_period,
                *late_delays,
            ]
        )

    def money(self, low: int, high: int) -> Decimal:
        return Decimal(self.randint(low * 100, high * 100)).scaleb(-2)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = RandomDataGenerator(seed)
    tables = {
        **_generate_bank_lookups(rng),
        "ledger": _generate_ledger(rng),
        "stock_item_versions": _generate_item_versions(rng),
        "order_lines": _generate_order_lines(rng),
        **_generate_payroll(rng),
    }
    return tables | {
        "exchange_rates": _generate_exchange_rates(rng),
        "stock_item_arrivals": _generate_arrivals(rng, tables),
    }


def _generate_exchange_rates(rng: RandomDataGenerator) -> list[tuple]:
    edge_rates = [
        None,
        Decimal(0),
        Decimal(-1),
        Decimal("0.000001"),
        Decimal("0.499999"),
        Decimal("999999999999.999999"),
    ]
    rate_keys = sorted(
        {
            (rng.choice([1, 1, 2, 9]), rng.moment().date() + timedelta(40))
            for _ in range(150)
        }
    )
    rows = [
        (*key, rng.choice([Decimal("0.5"), rng.money(1, 3), rng.choice(edge_rates)]))
        for key in rate_keys
    ]
    return rows + rng.sample(rows, 10)


def _generate_arrivals(
    rng: RandomDataGenerator, tables: dict[str, list]
) -> list[tuple]:
    version_keys = [
        (row["stock_item_id"], row["valid_from"])
        for row in tables["stock_item_versions"][10:]
    ]
    return [
        (item_id, start, start + rng.delay())
        for item_id, start in [*version_keys, (UNKNOWN_ID, rng.moment())]
    ]


def _generate_bank_lookups(rng: RandomDataGenerator) -> dict[str, list]:
    def random_names() -> tuple:
        return rng.text("Ana", 100), rng.text("Lee", 100)

    def random_city_id() -> int | None:
        return rng.mostly(rng.randint(1, 3), None, 4, 5, UNKNOWN_ID)

    def random_identifier(pattern: str) -> str | None:
        return rng.mostly(
            pattern.format(rng.randint(0, 70)),
            None,
            "",
            "n/a",
            "0",
            "(0)",
            "٣",
            "9" * 16,
        )

    titles = [
        "Account adviser",
        "ACCOUNT ADVISER  ",
        "account adviser",
        " Account adviser",
        "Account adviser\n",
        None,
    ]
    birth_date = date(1980, 1, 1)
    return {
        "location_types": list(
            enumerate(
                ["ATM", "atm  ", " ATM", "ATM\n", "Branch", "branch ", None], start=1
            )
        ),
        "bank_locations": [
            *((n, n, "Spot") for n in range(1, 8)),
            (8, None, None),
            (9, UNKNOWN_ID, "Lost"),
        ],
        "cities": [
            (1, "Ost", "North", 5),
            (2, "", "north", None),
            (3, "Sud", "South", 7),
            (4, "X", None, 1),
            (5, "y" * 51, "Far", 1),
        ],
        "currencies": [
            (1, "A", "Alpha", "a", None),
            (2, "A", None, "😀" * 20, ""),
            (3, "B", "Beta", "b" * 21, "B"),
        ],
        "bank_customers": [(1, "Bo", "Ek", "M", None, birth_date, None, None, True, 1)]
        + [
            (
                n,
                *random_names(),
                rng.text("F", 1),
                random_identifier("X-{:03}"),
                birth_date,
                rng.text("Dale", 100),
                random_identifier("+{:03}"),
                rng.mostly(True, False, None),
                random_city_id(),
            )
            for n in range(2, 45)
        ],
        "bank_employees": [
            (1, "Cy", "Ek", None, titles[0], birth_date, "S", "M", birth_date, 1)
        ]
        + [
            (
                n,
                *random_names(),
                rng.text("E1", 50),
                titles[n % 6],
                birth_date,
                rng.text("M", 1),
                "F",
                birth_date,
                random_city_id(),
            )
            for n in range(2, 14)
        ],
        "bank_accounts": [(1, "N1", Decimal(100), 1, 1, 1), (2, "N|2", None, 1, 1, 1)]
        + [
            (
                n,
                rng.mostly(f"N{n}", None, "N1", "n1", "N1 ", "9" * 21),
                rng.mostly(rng.money(0, 200), None),
                rng.mostly(rng.randint(1, 20), None, UNKNOWN_ID),
                rng.mostly(rng.randint(1, 2), None, 3, UNKNOWN_ID),
                rng.mostly(rng.randint(1, 13), None, UNKNOWN_ID),
            )
            for n in range(3, 60)
        ],
    }


def _generate_ledger(rng: RandomDataGenerator) -> list[tuple]:
    gaps = [
        timedelta(0),
        timedelta(seconds=60),
        timedelta(minutes=10),
        timedelta(hours=24),
    ]
    transactions = [
        *(
            (2, datetime(2023, month, 9), MAX_AMOUNT * sign, 1)
            for month, sign in [(5, 1), (5, 1), (6, -1), (7, -1)]
        ),
        (50, datetime(2022, 1, 5), None, 1),
        (50, datetime(2022, 3, 5), Decimal(0), 1),
        (51, datetime(1969, 12, 31, 23, 59), Decimal("-0.50"), 1),
        (52, datetime(2025, 2, 1), Decimal(-5), 1),
    ]
    while len(transactions) < 1200:
        account_id = rng.rarely(
            1 if rng.random() < 1 / 3 else rng.randint(3, 49), None, UNKNOWN_ID, -7
        )
        event_time = rng.moment()
        location_id = rng.mostly(
            rng.choice([1, 1, 2, 3, 4, 5, 6]), None, 7, 8, 9, UNKNOWN_ID
        )
        amount = rng.mostly(
            rng.money(-300, 280), None, Decimal(0), Decimal("-0.01"), Decimal(-9000)
        )
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            transactions.append(
                (account_id, rng.rarely(event_time, None), amount, location_id)
            )
            event_time += rng.choice(gaps) + rng.choice([0, 0, 1]) * MICROSECOND
    ids = rng.sample(range(2**33, 2**33 + 5000), len(transactions))
    rows = [
        (n, *txn, (txn[1] or rng.moment()) + rng.delay())
        for n, txn in zip(ids, transactions)
    ]
    rows += rng.sample(rows, 60) + [rows[20]] * 300
    rng.shuffle(rows)
    return rows


def _generate_item_versions(rng: RandomDataGenerator) -> list[dict]:
    version_keys = {
        (1 if rng.random() < 1 / 3 else rng.randint(2, 25), rng.moment())
        for _ in range(180)
    }
    rows = [
        {
            "stock_item_id": item_id,
            "stock_item": rng.text("Hinge", 100),
            "color": rng.text("Red", 20),
            "selling_package": rng.text("Box", 50),
            "buying_package": "Tray",
            "brand": rng.choice(
                ["Acme", "Acme", "acme ", " Acme", "Žito", rng.text("Bolt", 50)]
            ),
            "size": rng.text("S", 20),
            "lead_time_days": rng.rarely(7, None, -1),
            "quantity_per_outer": rng.mostly(4, None),
            "is_chiller_stock": rng.rarely(False, None),
            "barcode": rng.text("001", 50),
            "tax_rate": rng.mostly(Decimal(18), None, Decimal(0)),
            "unit_price": rng.choice(
                [
                    Decimal("0.5"),
                    Decimal("0.5"),
                    rng.mostly(MAX_AMOUNT, None, -MAX_AMOUNT),
                ]
            ),
            "recommended_retail_price": rng.mostly(Decimal(3), None),
            "typical_weight_per_unit": rng.rarely(Decimal("0.125"), None),
            "photo": rng.mostly(None, b"", rng.randbytes(900)),
            "valid_from": start,
        }
        for item_id, start in sorted(version_keys)
    ]
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _generate_order_lines(rng: RandomDataGenerator) -> list[dict]:
    # Backorder links: a 40-level chain, a cycle with an incoming edge, a self-reference and a dangling reference.
    parents = {n: n + 1 for n in range(1, 41)} | {
        50: 51,
        51: 52,
        52: 50,
        53: 52,
        54: 54,
        55: UNKNOWN_ID,
        56: 41,
    }
    skewed_item_ids = [1] * 12 + list(range(2, 28))
    rows = []
    for order_id in range(1, 140):
        for _ in range(30 if order_id == 60 else rng.randint(1, 3)):
            modified_at = rng.moment()
            picker_id = rng.choice([None, 2, 3])
            delay = rng.delay()
            item_ids = (
                range(1, 90)
                if 61 <= order_id <= 64
                else rng.choices(skewed_item_ids, k=rng.randint(1, 4))
            )
            for item_id in item_ids:
                line = {
                    "order_id": rng.rarely(order_id, None),
                    "order_date": rng.rarely(
                        modified_at.date(), None, date(2000, 12, 31)
                    ),
                    "backorder_id": parents.get(order_id) or rng.rarely(None, 100),
                    "description": rng.choice(EDGE_CASE_STRINGS),
                    "package": rng.text("Box", 50),
                    "quantity": rng.mostly(
                        rng.randint(1, 9), None, 0, -3, -(2**31), 2**31 - 1
                    ),
                    "unit_price": rng.mostly(
                        rng.money(1, 40), None, Decimal("0.05"), Decimal(0), MAX_AMOUNT
                    ),
                    "tax_rate": rng.choice(
                        [Decimal(10), Decimal("12.345"), rng.mostly(0, None, 900)]
                    ),
                    "city_id": rng.mostly(1, None, 5, UNKNOWN_ID),
                    "customer_id": rng.mostly(order_id % 7, None, UNKNOWN_ID),
                    "stock_item_id": rng.rarely(item_id, None),
                    "salesperson_id": rng.mostly(order_id % 3 + 1, None, UNKNOWN_ID),
                    "picker_id": rng.mostly(picker_id, None, UNKNOWN_ID),
                    "last_modified_when": rng.rarely(modified_at, None),
                    "received_at": modified_at + rng.mostly(delay, rng.delay()),
                }
                rows += [line] * rng.mostly(1, 2, 3)
    rng.shuffle(rows)
    return rows


def _generate_payroll(rng: RandomDataGenerator) -> dict[str, list]:
    names = [
        "Ana Lee",
        "ana lee",
        "Ana de Silva ",
        "Ana",
        " Ana",
        "Ana  Lee",
        "Ana\tLee",
        "Ana Lee ",
        "Éva Öz",
        "Жан Як",
        "😀 Ａ",
        "Ａ 😀",
        "_x _y",
        "",
        " ",
        None,
        "a" * 100 + " b",
        "a" * 101 + " b",
        "b" * 101,
    ]
    salaries = []
    for salary_id in range(1, 500):
        gross = rng.mostly(
            rng.money(29_000, 61_000),
            Decimal(30_000),
            Decimal(60_000),
            Decimal("-0.05"),
            Decimal(0),
        )
        regular = rng.money(0, 900)
        bonus = rng.rarely(Decimal(5), MAX_AMOUNT)
        salaries.append(
            {
                "salary_id": salary_id,
                "person_id": rng.mostly(rng.randint(1, 40), -13, UNKNOWN_ID),
                "month": rng.mostly(rng.randint(1, 12), 13, 0, -1),
                "year": rng.choice([2019, 2022, 2023]),
                "gross_amount": rng.rarely(gross, MAX_AMOUNT, -MAX_AMOUNT),
                "net_amount": regular + rng.mostly(5, Decimal("5.01")),
                "regular_work_amount": regular,
                "bonus_amount": bonus,
                "overtime_amount": Decimal(0),
                "vacation_days": rng.rarely(rng.randint(0, 3), -4, 32_767),
                "sick_leave_days": rng.randint(0, 2),
            }
        )
    return {
        "people": [(n, rng.choice(names)) for n in [*range(-1, 260), 2**35]],
        "salaries": salaries,
        "nation": [(3, "Zed", 0), (2, "alba", 1), (1, "Zed", 1), (0, "Éire", 0)],
        "region": [(0, "East"), (1, "West ")],
    }
