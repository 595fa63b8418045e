"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Token windows (n-grams) of the document and item templates are joined by hash. Windows with the same document-to-item
offset form one occurrence, whose slots must be substituted consistently. Only built-in Spark SQL functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from starmart.llm.templates import NAME, NAME_WORDS, spelling_variants, with_template
from starmart.operators.joins import join_salted
from starmart.session import materialize_as_table

# Maximum number of 64-bit words in the benchmark's Bloom filter, regardless of benchmark size.
_BLOOM_NUM_WORDS = 1 << 20
_BLOOM_WORD_INDEX = f"key & {_BLOOM_NUM_WORDS - 1}"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching documents to benchmark items.

    window: number of tokens per window. A shorter item forms a single window.
    min_item_tokens: shorter items are skipped because they often occur in uncontaminated text.
    min_fixed_tokens: windows with fewer non-slot tokens must match exactly; otherwise any numeric table would match.
    min_matched_tokens, min_coverage: a document must match either this many of an item's tokens or this fraction.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_fixed_tokens: int = 3
    min_matched_tokens: int = 13
    min_coverage: float = 0.7

    def __post_init__(self):
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens must lie between 1 and window")


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching pair of document (`doc_id`, `text`) and benchmark item (`item_id`, `text`).

    Each row has the item's `matched_tokens`, their fraction of the item (`coverage`), the number of `changed_slots`,
    and the `first_token` and `last_token` positions in the document. Matching ignores case, punctuation and
    whitespace. Changed slots count only if the occurrence always maps a value to the same replacement and
    keeps distinct names distinct; a full name may be shortened to its first or last word.

    Null and empty texts never match, and long texts are not truncated. Rows with the same ID, including null,
    count as one document or item. Other columns are ignored. If either input is empty, the result is empty.
    """
    item_windows_df = materialize_as_table(benchmark_windows(benchmark_df, rules))
    hits_df = join_salted(
        materialize_as_table(find_candidate_windows(docs_df, item_windows_df, rules)),
        item_windows_df,
        ["key", "width"],
    )
    matches_df = (
        _count_matched_tokens(hits_df)
        .groupBy("doc_id", "item_id", "item_tokens")
        .agg(
            expr("size(collect_set(place)) AS matched_tokens"),
            expr(
                "size(collect_set(place)) - size(collect_set(if(changed, null, place))) AS changed_slots"
            ),
            expr("min(shift + place) AS first_token"),
            expr("max(shift + place) AS last_token"),
        )
    )
    meets_threshold = (col("matched_tokens") >= rules.min_matched_tokens) | (
        col("coverage") >= rules.min_coverage
    )
    matches_df = matches_df.withColumn(
        "coverage", expr("matched_tokens / item_tokens")
    ).filter(meets_threshold)
    # Spelling variants can differ in token count, so report the item's best-matching variant.
    metrics = struct(
        "matched_tokens", "coverage", "changed_slots", "first_token", "last_token"
    )
    best_match = max_by(
        metrics, struct("coverage", -col("changed_slots"), "item_tokens")
    )
    return (
        matches_df.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add `contaminated`, `n_items` and the `item_id`, `coverage` and `changed_slots` of the best match.

    The best match has the highest coverage, with ties broken by lowest `item_id`. Each row of `docs_df` is returned
    once, and existing columns with these names are replaced. See `find_benchmark_matches` for edge cases.
    """
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "changed_slots"))
    doc_matches = find_benchmark_matches(docs_df, benchmark_df, rules).groupBy("doc_id")
    doc_matches = materialize_as_table(
        doc_matches.agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    new_columns = {
        "contaminated": doc_matches["n_items"].isNotNull(),
        "n_items": coalesce(doc_matches["n_items"], lit(0)),
        "item_id": doc_matches["best"]["item_id"],
        "coverage": coalesce(doc_matches["best"]["coverage"], lit(0.0)),
        "changed_slots": doc_matches["best"]["changed_slots"],
    }
    base_df = docs_df.drop(*new_columns)
    joined_df = base_df.join(
        doc_matches, base_df["doc_id"].eqNullSafe(doc_matches["doc_id"]), "left"
    )
    return joined_df.select(
        base_df["*"], *(column.alias(name) for name, column in new_columns.items())
    )


def find_candidate_windows(
    docs_df: DataFrame, item_windows_df: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return document windows that pass a Bloom filter of `item_windows_df`. No others are stored or shuffled."""
    widths = item_windows_df.agg(collect_set("width")).first()[0] or [rules.window]
    bloom_df = item_windows_df.groupBy(expr(_BLOOM_WORD_INDEX).alias("word")).agg(
        expr(f"bit_or({_BLOOM_BIT_MASK}) AS bits")
    )
    return _document_windows(docs_df, widths, rules).join(
        broadcast(bloom_df),
        expr(f"word = {_BLOOM_WORD_INDEX} AND (({_BLOOM_BIT_MASK}) & ~bits) = 0"),
        "left_semi",
    )


def benchmark_windows(benchmark_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Return each item's token windows, once per distinct template among its spelling variants."""
    variants_df = benchmark_df.select(
        "item_id", explode(spelling_variants(col("text").cast("string"))).alias("text")
    )
    items_df = (
        with_template(variants_df)
        .distinct()
        .withColumn("spelling", xxhash64("tokens", "template"))
    )
    items_df = items_df.selectExpr(
        "*",
        "size(tokens) AS item_tokens",
        f"least(size(tokens), {rules.window}) AS width",
    )
    return _windows(
        items_df.filter(col("width") >= rules.min_item_tokens), rules
    ).selectExpr(
        "key",
        "width",
        "item_id",
        "spelling",
        "item_tokens",
        "start AS item_start",
        "slice(tokens, start + 1, width) AS asked",
        "slice(template, start + 1, width) AS template",
    )


def _document_windows(
    docs_df: DataFrame, widths: Sequence[int], rules: MatchRules
) -> DataFrame:
    templates_df = with_template(docs_df.selectExpr("doc_id", "string(text) AS text"))
    windows_df = _windows(
        templates_df.withColumn("width", explode(lit(sorted(widths)))), rules
    )
    return windows_df.selectExpr(
        "key", "width", "doc_id", "start", "slice(tokens, start + 1, width) AS found"
    )


def _windows(templates_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per sliding window of `width` tokens, with its `start` position and its hash as `key`."""
    starts = expr("if(size(tokens) >= width, sequence(0, size(tokens) - width), null)")
    template_codes, literal_codes = (
        [
            f"if({offset} < width, {code.format(f'start + {offset}')}, 0L)"
            for offset in range(rules.window)
        ]
        for code in ("codes[{}]", "xxhash64(tokens[{}]) | 1")
    )
    n_fixed = " + ".join(f"({code} & 1)" for code in template_codes)
    key_expr = f"if({n_fixed} >= {rules.min_fixed_tokens}, xxhash64({', '.join(template_codes)}), xxhash64({', '.join(literal_codes)}))"
    return templates_df.withColumn("start", explode(starts)).withColumn(
        "key", expr(key_expr)
    )


def _count_matched_tokens(hits_df: DataFrame) -> DataFrame:
    """Return the item tokens matched by each occurrence. An occurrence never has more tokens than its item."""
    unhyphenated = {
        side: transform(side, lambda token: translate(token, "-", " "))
        for side in ("asked", "found")
    }
    aligned_df = hits_df.withColumns(unhyphenated).selectExpr(
        "doc_id",
        "item_id",
        "spelling",
        "item_tokens",
        "start - item_start AS shift",
        """explode(transform(template, (entry, step) -> named_struct(
            'place', item_start + step, 'changed', asked[step] != found[step], 'verbatim', asked = found,
            'slot', if(entry = asked[step], null, struct(entry, asked[step] AS asked, found[step] AS found))
        ))) AS token""",
    )
    occurrences_df = aligned_df.groupBy(
        "doc_id", "item_id", "spelling", "item_tokens", "shift"
    ).agg(
        collect_set(struct("token.place", "token.changed", "token.verbatim")).alias(
            "tokens"
        ),
        collect_set("token.slot").alias("slots"),
    )
    matched_tokens = when(_is_consistent(col("slots")), col("tokens")).otherwise(
        F.filter("tokens", lambda token: token["verbatim"])
    )
    return occurrences_df.select(
        "doc_id", "item_id", "item_tokens", "shift", inline(matched_tokens)
    )


def _is_consistent(slots: Column) -> Column:
    """Check that each value in the distinct `slots` has a single replacement and that names map one-to-one."""
    name_slots = F.filter(slots, lambda slot: slot["entry"] == NAME)
    other_slots = F.filter(slots, lambda slot: slot["entry"] != NAME)

    def count_distinct(values: Column) -> Column:
        return size(array_distinct(values))

    def is_one_to_one(n_words: int) -> Column:
        """Check that names map one-to-one on their first `n_words` words, counting from the end if negative."""
        item_names, doc_names = (
            transform(
                name_slots[side], lambda name: substring_index(name, " ", n_words)
            )
            for side in ("asked", "found")
        )
        n_pairs = count_distinct(
            arrays_zip(item_names.alias("asked"), doc_names.alias("found"))
        )
        return (count_distinct(item_names) == n_pairs) & (
            count_distinct(doc_names) == n_pairs
        )

    return (count_distinct(other_slots["asked"]) == size(other_slots)) & (
        is_one_to_one(NAME_WORDS) | is_one_to_one(1) | is_one_to_one(-1)
    )
