"""Corpus preprocessing pipeline: four filter stages followed by packing into training sequences.

Each stage takes a Spark session, the previous stage's output and the source table directory, which provides the
model training data and the benchmark. Filter stages preserve their input columns, regardless of column names.
Every stage returns an empty result for empty input.

    spark-submit corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from starmart.llm.decontamination import flag_contamination
from starmart.llm.language import UNDETERMINED, identify_language
from starmart.llm.queries import (
    SHINGLE_WORDS,
    SIMHASH_MAX_DISTANCE,
    read_corpus_table,
    language_model,
    packed_pieces,
    toxicity_model,
)
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.toxicity import grade_toxicity
from starmart.session import build_session, materialize_as_table

# Minimum fraction of a document's n-grams that must be in the predicted language's vocabulary.
MIN_LANGUAGE_SCORE = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept, and duplicate rows get the same label."""
    return (
        grade_toxicity(_to_operator_input(docs), toxicity_model(spark, sf_dir))
        .filter("NOT toxic")
        .select("document.*")
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, including texts that are null, empty or contain no letters."""
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return (
        identify_language(_to_operator_input(docs), language_model(spark, sf_dir))
        .filter(is_known)
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest document id in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with the same id are kept or dropped together."""
    flagged = flag_contamination(
        _to_operator_input(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences and return each piece's ids and position. A null text yields a single EOS token."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and nest the original row in a struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack a corpus."
    )
    parser.add_argument(
        "source", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source).write.parquet(args.output)
