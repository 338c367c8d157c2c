"""Corpus operators with their production settings, each run on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from rainspark.llm import (
    embedding_dedup,
    exact_dedup,
    language,
    line_dedup,
    minhash,
    packing,
    secret_scan,
    sentence_pieces,
    toxicity,
)
from rainspark.llm.steps import text_or_empty
from rainspark.llm.tokens import get_tokenizer_path
from rainspark.sources.tables import load_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_BPE_FILE = "piece_bpe_32k.model"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    pieces = packing.tokenize_and_split(
        _load_documents(spark, data_dir), get_tokenizer_path(BYTE_BPE_FILE)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that duplicate an earlier line in the corpus."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_duplicate_lines(docs, counts=True)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity 0.95."""
    return embedding_dedup.find_near_vectors(load_table(spark, data_dir, "embeddings"))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether its median grade is above 0."""
    docs = _load_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(docs, load_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "toxicity.severity", (col("toxicity.grade") > 0).alias("toxic")
    )


def sentencepiece_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with BPE dropout and check that the ids decode to the original text."""
    model_path = get_tokenizer_path(SENTENCEPIECE_BPE_FILE)
    encoded = sentence_pieces.encode_texts(_load_documents(spark, data_dir), model_path)
    encoded = encoded.select(
        "doc_id", "ids", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return sentence_pieces.decode_ids(encoded, model_path).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_ids"),
        (sha2("text", 256) == col("text_sha256")).alias("lossless"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, a digest of the matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secret_scan.scan_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def exact_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each as kept."""
    content = exact_dedup.fold_ascii_case(col("text"))
    duplicates = exact_dedup.find_exact_duplicates(
        _load_documents(spark, data_dir), content, keep="largest"
    )
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share, holding 20% out of training."""
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    docs = _load_documents(spark, data_dir)
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        col("language.share").alias("score"),
        array_join("language.mixture.lang", ",").alias("languages"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return minhash.find_near_copies(_load_documents(spark, data_dir))
