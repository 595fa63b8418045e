"""Small test corpora and helpers. All text in this directory is synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Null, empty, blank, very long and non-Latin texts, a null ID, a duplicate row, a duplicate ID and boundary IDs.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (4, generate_text(4, 60_000)),
    (5, "Größe 12,5 € 日本語 🙂 x\x00y"),
    (None, "a text without an id"),
    (6, "the same row twice"),
    (6, "the same row twice"),
    (7, "one id"),
    (7, "with two texts"),
    (-(2**63), "lowest"),
    (2**63 - 1, "x" * 5_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: str = ""
) -> DataFrame:
    """Create a `doc_id`, `text` DataFrame, with each `clashing` column set to "theirs" to test name collisions."""
    return make_df(spark, "doc_id long, text string", rows).withColumns(
        {c: lit("theirs") for c in clashing.split()}
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()
