"""Extract text templates: lowercase tokens with numbers, names and units replaced by typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# Maximum number of words in a name.
NAME_WORDS = 3

# English numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years mph kph
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp $ € £ ¥ ₹ percent % degree degrees °
""".split()
# Words that are capitalized at the start of a sentence or question but are not names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every explain find for from
    given he her his how if in is it its let of on she so solve suppose that the their then there these they this
    to was we were what when where which while who why with write you
""".split()

_LETTER = r"[\p{L}\p{M}]"
_NUMBER_WORD = f"(?i:{'|'.join(NUMBER_WORDS)})(?!{_LETTER})"
_NAME_WORD = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(SENTENCE_OPENERS)})(?!{_LETTER})){_LETTER}++"
_NUMBER_CONTINUATION = f"(?:[ -]{_NUMBER_WORD}){{1,6}}"
_FULL_NAME = f"{_NAME_WORD}(?:[ -]{_NAME_WORD}){{1,{NAME_WORDS - 1}}}"
# Prefilter on the first three letters, which rejects most words much faster than trying every number word.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({*letters, *map(str.upper, letters)}))}]"
    for letters in zip(*NUMBER_WORDS)
)
_TOKEN = "|".join(
    [
        f"(?={_NUMBER_WORD_PREFIX}[a-zA-Z]*+[ -]{_NUMBER_WORD_PREFIX}){_NUMBER_WORD}{_NUMBER_CONTINUATION}",
        # Require an adjacent lowercase word to distinguish a full name from part of a title-case headline.
        rf"(?=\p{{Lu}})(?:{_FULL_NAME}(?=[^\p{{L}}]{{1,3}}\p{{Ll}})|(?<=\b\p{{Ll}}{{1,20}} ){_FULL_NAME})",
        f"{_LETTER}[a-z]*+{_LETTER}*+",
        rf"\d+(?:[.,/:]\d+){{0,6}}(?:{_NUMBER_CONTINUATION})?",
        # Match a percent, degree or currency sign only when it is next to a number.
        r"[%°\p{Sc}](?:(?= ?\d)|(?<=\d ?.))",
    ]
)


def spelling_variants(text: Column) -> Column:
    """Return the case and separator variants of `text` that can produce a different template.

    Names are not detected in single-case text, and changes to spacing or punctuation split or merge multi-word names.
    """
    separator_pattern = rf"(?<={_LETTER})[\s\p{{P}}]+(?={_LETTER})"
    spacing_variants = [
        text,
        *(
            regexp_replace(text, separator_pattern, separator)
            for separator in (" ", "\n")
        ),
    ]
    return array(*spacing_variants, *map(lower, spacing_variants))


def with_template(texts: DataFrame) -> DataFrame:
    """Replace `text` with three array columns, each with one element per token.

    `tokens` holds the lowercase tokens, `template` the same tokens with placeholders substituted, and `codes` the
    hashes of the template tokens: even for placeholders, odd otherwise. A name is up to three mixed-case words, and
    a number can also span several words, so "Mary Ann" maps to one placeholder like "Tom", and "twenty-five" like "7".
    """
    # Consume common trailing separators to avoid a failed match attempt at each one.
    raw_tokens = regexp_extract_all(
        coalesce("text", lit("")), lit(f"({_TOKEN})[ .,]*+"), 1
    )
    return (
        texts.withColumn("written", raw_tokens)
        .withColumn("tokens", transform("written", lambda token: lower(token)))
        .withColumn("template", zip_with("written", "tokens", _placeholder_or_token))
        .withColumn("codes", transform("template", _hash_template_token))
        .drop("text", "written")
    )


def _hash_template_token(entry: Column) -> Column:
    return when(entry.startswith("<"), shiftleft(xxhash64(entry), 1)).otherwise(
        xxhash64(entry).bitwiseOR(1)
    )


def _placeholder_or_token(written: Column, token: Column) -> Column:
    starts_with_digit = (token < ":") & (token >= "0")
    is_multiword_number = (token.contains(" ") | token.contains("-")) & token.rlike(
        f"^{_NUMBER_WORD}{_NUMBER_CONTINUATION}$"
    )
    return (
        when(starts_with_digit | token.isin(NUMBER_WORDS) | is_multiword_number, NUMBER)
        .when(token.isin(UNITS), UNIT)
        .when(
            (written != token)
            & ~token.isin(SENTENCE_OPENERS)
            & (written != upper(written)),
            NAME,
        )
        .otherwise(token)
    )
