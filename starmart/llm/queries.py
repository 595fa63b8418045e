"""Corpus queries that run the operators with production settings, given a Spark session and a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, size

from starmart.llm.decontamination import flag_contamination
from starmart.llm.language import (
    LanguageFilters,
    identify_language,
    train_language_filters,
)
from starmart.llm.packing import pack_documents, unpack_pieces
from starmart.llm.repetition import flag_repetition
from starmart.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from starmart.llm.simhash import group_near_duplicates
from starmart.llm.token_files import read_documents, write_token_files
from starmart.llm.tokens import ID_TYPE, tokenizer_file
from starmart.llm.toxicity import ToxicityModel, grade_toxicity, train_toxicity
from starmart.session import new_scratch_path

VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 1024
NUM_SHARDS = 8
SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 2


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train the toxicity model on `labels`, whose `toxic` column is the grade: 0 is harmless, higher is more severe."""
    labels_df = read_corpus_table(spark, source_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return train_toxicity(read_corpus_table(spark, source_dir, "documents"), labels_df)


def language_model(spark: SparkSession, source_dir: str) -> LanguageFilters:
    """Train the language identifier on `documents`, holding out 25% to evaluate accuracy."""
    return train_language_filters(
        read_corpus_table(spark, source_dir, "documents").filter(~_is_held_out())
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into training sequences and return each piece's position, token `ids` and checksum."""
    sequences = pack_documents(
        docs, tokenizer_file(VOCABULARY), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return unpack_pieces(sequences).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "size_class", "ids"),
    )


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, source_dir, "documents"),
        output_dir,
        tokenizer_file(VOCABULARY),
        FILE_END_ID,
    )
    return read_documents(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    predictions_df = grade_toxicity(
        read_corpus_table(spark, source_dir, "documents"),
        toxicity_model(spark, source_dir),
    )
    return predictions_df.select("doc_id", "toxic", "severity", "grade", "p_toxic")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    predictions_df = identify_language(
        read_corpus_table(spark, source_dir, "documents"),
        language_model(spark, source_dir),
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's key-based shard and slot, and its shard assignment if one more shard were added."""
    digests_df = read_corpus_table(spark, source_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    shard_after_resize = shard_for_key(
        col("doc_id"), build_uniform_tree(NUM_SHARDS + 1)
    )
    return assign_shards(digests_df, build_uniform_tree(NUM_SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize.alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each document contains a `benchmark` item, along with its best-matching item."""
    docs = read_corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    return flag_contamination(
        docs, read_corpus_table(spark, source_dir, "benchmark")
    ).drop("text")


def repetition_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the repetition filter."""
    return flag_repetition(read_corpus_table(spark, source_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "covered_fraction",
            "longest_repeat",
            size("repeat_spans").alias("n_repeat_spans"),
        ),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the lowest id among its exact and near duplicates."""
    groups_df = group_near_duplicates(
        read_corpus_table(spark, source_dir, "documents"),
        SHINGLE_WORDS,
        SIMHASH_MAX_DISTANCE,
    )
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return packed_pieces(read_corpus_table(spark, source_dir, "documents")).drop("ids")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
