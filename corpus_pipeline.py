"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rainspark.llm import language, line_dedup, minhash, packing, secret_scan
from rainspark.llm.queries import BYTE_BPE_FILE
from rainspark.llm.steps import store, stores_result, text_or_empty
from rainspark.llm.tokens import get_tokenizer_path
from rainspark.sources.tables import load_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model, then drop documents with no letters or no majority language."""
    return language.filter_by_language_share(docs, language.train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that end up blank."""
    deduped_df = line_dedup.remove_duplicate_lines(docs)
    return _recompute_n_chars(deduped_df.where(text_or_empty().rlike(r"\S")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _recompute_n_chars(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token IDs and its position in a packed sequence."""
    return packing.pack_pieces(
        packing.tokenize_and_split(docs, get_tokenizer_path(BYTE_BPE_FILE))
    )


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Only the final result stays materialized."""
    return _packed_corpus(load_table(spark, sf_dir, "documents"), sf_dir)


@stores_result
def _packed_corpus(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = store(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length(text_or_empty()).cast(docs.schema["n_chars"].dataType)
    )
