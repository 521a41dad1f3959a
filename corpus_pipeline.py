"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All but the last preserve their input columns, including extra
ones. See each operator's docstring for how it handles nulls, duplicate rows and ties. Empty input produces empty
output. Null text is treated as empty text: the classifier scores both the same, and if it accepts them they count as
near-duplicates, so only the first is kept and it has no tokens.

Line deduplication can mask a near-duplicate or a quoted benchmark item, so the next two stages also check the
original text of each shortened document in the ``documents`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from fixledger.llm.decontamination import drop_contaminated
from fixledger.llm.frames import stage
from fixledger.llm.line_dedup import find_shortened_texts, remove_repeated_chunks
from fixledger.llm.quality import filter_by_quality
from fixledger.llm.queries import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    load_tokenizer_model,
)
from fixledger.llm.simhash import drop_near_duplicates
from fixledger.llm.tokenizer import encode_texts
from fixledger.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    return filter_by_quality(
        docs, fit_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and update ``n_chars``. Drop a document only if this leaves it blank."""
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    is_changed = col("n_removed_lines") > 0
    updates = {
        "text": col("text"),
        "n_chars": when(is_changed, length("text")).otherwise(col("row.n_chars")),
    }
    columns = [updates.get(name, col("row")[name]).alias(name) for name in docs.columns]
    return deduped_df.filter(~is_changed | col("text").rlike(r"\S")).select(columns)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(
        docs,
        shingle_words=3,
        radius=2,
        cuts=find_shortened_texts(docs, _read_documents(spark, sf_dir)),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    benchmark_df = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return drop_contaminated(
        docs,
        benchmark_df,
        cuts=find_shortened_texts(docs, _read_documents(spark, sf_dir)),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with its SentencePiece token ids, token count and a round-trip decoding flag."""
    return encode_texts(docs, load_tokenizer_model()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory as Parquet."""
    docs = _read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))
