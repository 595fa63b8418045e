"""Customer entity resolution: link related customers and merge duplicate records of the same person."""

import unicodedata
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    translate,
    xxhash64,
)

from starmart.bank.dimensions import with_city
from starmart.functions.text import extract_digits
from starmart.operators.graph import connected_components_by_value
from starmart.operators.joins import join_aggregates, join_salted
from starmart.session import materialize


class MatchRule(NamedTuple):
    """A rule requiring an exact match on `equal`, a fuzzy match on `similar` and no conflict on `unless`."""

    equal: tuple[str, ...]
    similar: str
    unless: tuple[str, ...] = ("number", "born", "gender")


# Without a shared national ID, both first and last name must match; one of them may contain a typo.
MATCH_RULES = tuple(
    rule
    for fuzzy_col, exact_col in (("first", "last"), ("last", "first"))
    for rule in (
        MatchRule(("number", exact_col), fuzzy_col, unless=()),
        MatchRule(("number",), fuzzy_col),
        MatchRule(("born", "phone", exact_col), fuzzy_col),
        MatchRule(("born", exact_col), fuzzy_col),
        MatchRule(("phone", exact_col), fuzzy_col),
    )
)

# Minimum total weight of matching attributes for a rule to produce a match.
MATCH_WEIGHT = 100
# An ID or phone loses weight with each doubling of the distinct names sharing it, which discounts placeholder values.
WEIGHTS = {
    "first": "30",
    "last": "30",
    "born": "48",
    "number": "greatest(100 - 20 * log2(number_names), 0)",
    "phone": "greatest(55 - 5 * log2(phone_names), 0)",
}
_CONFLICT_COLUMNS = ("number", "born", "gender")
# Maps accented Latin letters to their base letters.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def find_linked_groups(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group customers linked directly or transitively by a shared national ID or phone number."""
    identifiers = array(
        concat(lit("id "), extract_digits("national_id_number")),
        concat(lit("phone "), extract_digits("phone_number")),
    )
    node_values = customers.select(
        col("customer_id").alias("node"), explode(identifiers).alias("value")
    ).dropna()
    account_counts = accounts.groupBy("customer_id").agg(expr("count(*) AS accounts"))
    members = materialize(
        _with_component(customers.select("customer_id"), node_values).join(
            account_counts, "customer_id", "left"
        )
    )
    groups = members.groupBy("component").agg(
        expr("min(customer_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("nvl(sum(accounts), 0) AS group_accounts"),
    )
    return join_aggregates(members, groups, ["component"]).drop("component", "accounts")


def match_records(customers: DataFrame) -> DataFrame:
    """Map each `customer_id` to a `member_id`, the lowest id among the records linked by `MATCH_RULES`.

    Fuzzy name matching ignores case, accents and spacing and allows one typo, with a larger penalty for shorter
    names. Each rule generates exact match keys, which avoids pairwise comparisons. Records that share a key but
    have conflicting attributes are split by the values of those attributes.
    """
    records = _normalize_match_attributes(customers)
    match_keys = materialize(_match_keys(records))
    conflict_flags = [
        expr(f"min({column}) != max({column}) AS {column}_differs")
        for column in _CONFLICT_COLUMNS
    ]
    split_exprs = ", ".join(
        f"if({column}_differs, nvl(string({column}), '?'), '')"
        for column in _CONFLICT_COLUMNS
    )
    node_values = join_aggregates(
        match_keys, match_keys.groupBy("value").agg(*conflict_flags), ["value"]
    )
    node_values = materialize(
        node_values.selectExpr("node", f"concat_ws('|', value, {split_exprs}) AS value")
    )
    linked = materialize(_with_component(records, node_values))

    # An incomplete record can link two different people. Split components with conflicts by national ID where
    # available, and otherwise by an exact match on all remaining attributes.
    has_conflict = " OR ".join(f"{column}_differs" for column in _CONFLICT_COLUMNS)
    identity_key = "nvl(number, to_json(struct(first, last, born, gender, phone)))"
    entities = join_aggregates(
        linked, linked.groupBy("component").agg(*conflict_flags), ["component"]
    )
    entities = entities.selectExpr(
        "customer_id",
        "component",
        f"if({has_conflict}, {identity_key}, null) AS person",
    )
    members = entities.groupBy("component", "person").agg(
        expr("min(customer_id) AS member_id")
    )
    return join_aggregates(entities, members, ["component", "person"]).select(
        "customer_id", "member_id"
    )


def merge_records(
    customers: DataFrame, cities: DataFrame, matches: DataFrame
) -> DataFrame:
    """Merge matched customer records into one golden record per `member_id` in `matches`.

    Identity attributes take the earliest non-blank value, and contact details take the latest.
    """

    def id_if_populated(column: str) -> str:
        return f"if(trim(string({column})) != '', customer_id, null)"

    identity_cols = [
        "first_name",
        "last_name",
        "gender",
        "national_id_number",
        "date_of_birth",
    ]
    return (
        with_city(customers, cities, "left")
        .join(matches, "customer_id")
        .withColumn("phone", extract_digits("phone_number"))
        .groupBy("member_id")
        .agg(
            expr("count(*) AS record_count"),
            *(
                expr(f"min_by({column}, {id_if_populated(column)}) AS {column}")
                for column in identity_cols
            ),
            expr(f"max_by(phone_number, {id_if_populated('phone')}) AS phone_number"),
            expr("bool_or(is_active) AS is_active"),
            *(
                expr(f"max_by({c}, {id_if_populated('city_name')}) AS {c}")
                for c in ("city_name", "region", "population")
            ),
        )
    )


def _with_component(customers: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add each customer's connected `component` based on shared values. Unlinked customers use their own id."""
    components = connected_components_by_value(node_values).withColumnRenamed(
        "node", "customer_id"
    )
    linked = customers.join(components, "customer_id", "left")
    return linked.withColumn("component", coalesce("component", "customer_id"))


def _normalize_match_attributes(customers: DataFrame) -> DataFrame:
    """Normalize the match attributes and count the distinct names per national ID and per phone number.

    Blank values become null, as do national IDs whose match weight does not exceed that of a birth date.
    """
    records = customers.select(
        "customer_id",
        _normalize_name("first_name").alias("first"),
        _normalize_name("last_name").alias("last"),
        substring(_normalize_name("gender"), 1, 1).alias("gender"),
        extract_digits("national_id_number").alias("number"),
        extract_digits("phone_number").alias("phone"),
        col("date_of_birth").alias("born"),
    )
    records = enriched = materialize(records.repartition("customer_id"))
    for column in ("number", "phone"):
        name_counts = records.groupBy(column).agg(
            expr(f"count(DISTINCT struct(first, last)) AS {column}_names")
        )
        enriched = join_salted(
            enriched, name_counts.dropna(), [column], "left", like=records
        )
    reliable_id = expr(f"if({WEIGHTS['number']} > {WEIGHTS['born']}, number, null)")
    return materialize(enriched.withColumn("number", reliable_id))


def _normalize_name(column: str) -> Column:
    unaccented = translate(
        lower(column),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return nullif(regexp_replace(unaccented, r"\P{L}", ""), lit(""))


def _match_keys(records: DataFrame) -> DataFrame:
    """Return one row per record (`node`) and match key (`value`), with the attributes to check for conflicts."""

    def build_stack_row(index: int, rule: MatchRule) -> str:
        blocking_key = " || '|' || ".join([f"'{index}'", *rule.equal])
        weight = " + ".join(WEIGHTS[column] for column in rule.equal)
        conflict_exprs = (
            column if column in rule.unless else "null" for column in _CONFLICT_COLUMNS
        )
        return ", ".join(
            [
                blocking_key,
                f"double({weight})",
                rule.similar,
                WEIGHTS[rule.similar],
                *conflict_exprs,
            ]
        )

    stack_rows = ", ".join(
        build_stack_row(index, rule) for index, rule in enumerate(MATCH_RULES)
    )
    columns = ", ".join(
        ["block", "block_weight", "name", "name_weight", *_CONFLICT_COLUMNS]
    )
    blocks = records.selectExpr(
        "customer_id AS node", f"stack({len(MATCH_RULES)}, {stack_rows}) AS ({columns})"
    )
    # Most records are in singleton blocks, so skip generating name variants for them.
    hashed = blocks.filter("block IS NOT NULL AND name IS NOT NULL").withColumn(
        "block_hash", xxhash64("block")
    )
    candidate_blocks = hashed.groupBy("block_hash").count().filter("count > 1")
    # Symmetric delete: names with a missing, substituted or transposed letter match after at most one deletion each.
    return (
        join_aggregates(hashed, candidate_blocks, ["block_hash"], "left_semi")
        .selectExpr("*", "explode(sequence(0, length(name))) AS i")
        .selectExpr("*", "left(name, i - 1) || substring(name, i + 1) AS spelling")
        .filter(
            f"block_weight + name_weight * (1 - sign(i) / greatest(length(spelling), 1)) >= {MATCH_WEIGHT}"
        )
        .selectExpr("node", "block || '|' || spelling AS value", *_CONFLICT_COLUMNS)
    )
