"""Tests for customer record matching. All names, ID numbers and phone numbers are synthetic."""

from datetime import date, timedelta
from random import Random

from starmart.bank.customers import match_records
from starmart.bank.queries import customer_record_matching
from tests.support import make_df, collect_sorted, write_sources


def make_customer(
    customer_id,
    first_name,
    last_name,
    id_number=None,
    birth_year=None,
    phone=None,
    city=None,
    gender=None,
) -> tuple:
    return (
        customer_id,
        first_name,
        last_name,
        gender,
        id_number,
        birth_year and date(birth_year, 1, 1),
        None,
        phone,
        False,
        city,
    )


def test_merges_duplicates_but_not_similar_distinct_customers(strained, tmp_path):
    clusters = [
        # One person with a reformatted ID number, typos, accents and missing values.
        [
            make_customer(1, "Marisol", "Quintero", "X-100", None, "+9 111", city=1),
            make_customer(2, "Marsol", "Другая", "x100", 1980),
            make_customer(3, "MARISÓL ", "Quintreo", "", None, "9111", city=2),
            make_customer(4, "Marsol", "Другая", None, 1980, "n/a", city=99),
        ],
        # Twins and their father sharing a phone number.
        [make_customer(10, "Daniel", "Okafor", "200", 1990, "222")],
        [make_customer(11, "Daniela", "Okafor", "201", 1990, "222")],
        [make_customer(12, "Daniel", "Okafor", None, 1960, "222")],
        # A shared placeholder ID number.
        *(
            [make_customer(20 + n, "Helena", last_name, "000", 1950 + n)]
            for n, last_name in enumerate(["Voss", "Brandt", "Ruiz"])
        ),
        # The middle record is an ambiguous match for two people with different ID numbers.
        [make_customer(30, "Tobias", "Lindgren", "300", 1970)],
        [make_customer(31, "Tobias", "Lindgren", None, 1970, "333")],
        [make_customer(32, "Tobias", "Lindgren", "301", None, "333")],
        # Short names, and records with no attributes to match on.
        [make_customer(40, "Jan", "Novak", None, 1975)],
        [make_customer(41, "Jana", "Novak", None, 1975)],
        [make_customer(42, None, "")],
        [make_customer(43, None, "")],
        # Relatives whose names differ by one letter.
        [make_customer(50, "Mario", "Rossi", "500", 1965, "555", gender="M")],
        [make_customer(51, "Maria", "Rossi", None, None, "555", gender="F")],
        [make_customer(52, "Daniel", "Adeyemi", "520", 1991, gender="M")],
        [make_customer(53, "Daniela", "Adeyemi", None, 1991, gender="f")],
        # Same ID number and birth date, but no name similarity.
        [make_customer(60, "Helena", "Voss", "000000", 1944)],
        [make_customer(61, "Tobias", "Ruiz", "000000", 1944)],
        # Different people with the same name and a placeholder phone number.
        *(
            [make_customer(70 + n, "Laura", "Meyer", phone="000-0000")]
            for n in range(2)
        ),
        *(
            [make_customer(72 + n, letter * 4, letter * 6, phone="0000000")]
            for n, letter in enumerate("bcdfghjklm")
        ),
        # A typo in a short name, outweighed by a matching birth date and phone number.
        [
            make_customer(90, "John", "Smith", None, 1982, "901"),
            make_customer(91, "Jonh", "Smith", None, 1982, "901"),
        ],
        # A duplicate pair among same-name records with conflicting attributes.
        [
            make_customer(100, "Peter", "Brandt", None, 1955, "102"),
            make_customer(101, "Peter", "Brandt", None, 1955, "102"),
        ],
        [make_customer(102, "Peter", "Brandt", "111", 1955, "103")],
        [make_customer(103, "Peter", "Brandt", "112", 1955, "104")],
        [make_customer(104, "Peter", "Brandt", None, 1988, "102")],
    ]
    cities = [(1, "Ost", "North", 5), (2, "Sud", "South", None)]
    source_dir = write_sources(
        tmp_path, bank_customers=sum(clusters, []), cities=cities
    )
    merged = customer_record_matching(strained, source_dir).toArrow()
    assert collect_sorted(merged, "customer_id", "member_id", "record_count") == [
        (customer[0], cluster[0][0], len(cluster))
        for cluster in clusters
        for customer in cluster
    ]
    golden_record = (
        "Marisol",
        "Quintero",
        None,
        "X-100",
        date(1980, 1, 1),
        "9111",
        False,
        "Sud",
        "South",
        None,
    )
    assert [row[3:] for row in collect_sorted(merged)[:4]] == [golden_record] * 4


def test_matches_noisy_duplicates_without_false_positives(spark):
    rng = Random(11)
    names = ["".join(rng.choices("abdeiklmnorstu", k=8)) for _ in range(60)]

    def add_typo(name: str) -> str:
        pos = rng.randrange(len(name) - 1)
        left, right = name[pos], name[pos + 1]
        return (
            name[:pos]
            + rng.choice([left, "z" + right, right + left, left + left + right])
            + name[pos + 2 :]
        )

    def randomly_nullify(value):
        return value if rng.random() > 0.15 else None

    birth_dates = (
        date(1950, 1, 1) + timedelta(rng.randrange(18_000)) for _ in range(1500)
    )
    originals = [
        (
            n,
            rng.choice(names),
            rng.choice(names),
            None,
            f"{n:06}",
            birth_date,
            None,
            f"5{n // 3}",
        )
        for n, birth_date in enumerate(birth_dates)
    ]
    duplicates = [
        (
            n + 10_000,
            add_typo(first_name),
            last_name.upper(),
            None,
            randomly_nullify(id_number),
            randomly_nullify(birth_date),
        )
        for n, first_name, last_name, _, id_number, birth_date, _, _ in originals[:400]
    ]
    member_ids = dict(
        match_records(
            make_df(spark, "bank_customers", originals + duplicates)
        ).collect()
    )
    assert all(
        member_id in (customer_id, customer_id - 10_000)
        for customer_id, member_id in member_ids.items()
    )
    assert sum(
        member_ids[duplicate[0]] != duplicate[0] for duplicate in duplicates
    ) >= 0.95 * len(duplicates)


def test_precision_and_recall_with_households_short_names_and_placeholders(spark):
    rng = Random(4)
    first_names = "Jan Jana Mario Maria Daniel Daniela Paul Paula Leo Lea John Joan Emil Emilia Ivo Iva".split()
    last_names = [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 9))) for _ in range(120)
    ]
    originals = []
    for household in range(500):
        last_name = rng.choice(last_names)
        for name_index in rng.sample(range(len(first_names)), rng.randint(1, 4)):
            birth_date = date(1940, 1, 1) + timedelta(rng.randrange(25_000))
            id_number = "000000" if rng.random() < 0.05 else f"7{len(originals):05}"
            phone = "0000" if rng.random() < 0.15 else f"5{household:04}"
            originals.append(
                (
                    len(originals),
                    first_names[name_index],
                    last_name,
                    "MF"[name_index % 2],
                    id_number,
                    birth_date,
                    None,
                    phone,
                )
            )

    def make_noisy_duplicate(original: tuple) -> tuple:
        n, first_name, last_name, gender, *identity_fields, _, phone = original
        typo_pos = rng.randrange(1, len(first_name))
        first_name = rng.choice(
            [first_name, first_name[:typo_pos] + first_name[typo_pos - 1 :]]
        )
        id_number, birth_date = (
            value if rng.random() < 0.7 else None for value in identity_fields
        )
        return (
            n + 10_000,
            first_name,
            last_name,
            gender,
            id_number,
            birth_date,
            None,
            phone,
        )

    duplicates = list(map(make_noisy_duplicate, rng.sample(originals, 400)))
    member_ids = dict(
        match_records(
            make_df(spark, "bank_customers", originals + duplicates)
        ).collect()
    )
    matched_pairs = {
        (customer_id, member_id)
        for customer_id, member_id in member_ids.items()
        if customer_id != member_id
    }
    true_positives = matched_pairs & {
        (duplicate[0], duplicate[0] - 10_000) for duplicate in duplicates
    }
    assert len(true_positives) >= 0.995 * len(matched_pairs) and len(
        true_positives
    ) >= 0.9 * len(duplicates)
