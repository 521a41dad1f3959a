"""Predefined corpus jobs over a data directory that stores each table as ``<name>.parquet``.

``documents``: doc_id, text, lang, source, n_chars. ``labels``: doc_id, quality. ``benchmark``: item_id, text.
``embeddings``: vec_id, embedding. ``pages``: page_id, url, html.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, length, lit, sha2, size

from fixledger.errors import InputError
from fixledger.functions.expressions import collection_literal
from fixledger.llm.clustering import cluster_points, quantize
from fixledger.llm.decontamination import flag_contaminated
from fixledger.llm.frames import as_bytes
from fixledger.llm.language import identify_language, train_language_model
from fixledger.llm.line_dedup import remove_repeated_chunks
from fixledger.llm.neighbours import build_index, nearest
from fixledger.llm.quality import QualityModel, quality_score, train_quality_model
from fixledger.llm.simhash import cluster_near_duplicates
from fixledger.llm.substring_dedup import remove_repeated_substrings
from fixledger.llm.tokenizer import PieceModel, encode_texts, load_piece_model
from fixledger.llm.training import is_held_out
from fixledger.llm.window_dedup import remove_duplicate_windows
from fixledger.session import estimate_input_bytes
from fixledger.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
PIECE_MODEL_FILE = "piece_bpe_32k.model"
_BYTES_PER_CORE = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning it if it is too small to use all cores."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < num_cores * _BYTES_PER_CORE
        else df
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on the labelled ``docs``, excluding the held-out set."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", "quality"
    )
    train_labels = labels.filter(~is_held_out("doc_id")).distinct()
    return train_quality_model(
        docs.select("doc_id", "text").join(train_labels, "doc_id")
    )


def load_tokenizer_model(model_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``model_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise InputError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return load_piece_model(os.path.join(model_dir, PIECE_MODEL_FILE))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_chunks(read_corpus(spark, data_dir).select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return flag_contaminated(
        read_corpus(spark, data_dir).select("doc_id", "text"), benchmark
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_corpus(spark, data_dir)
    scored = docs.select(
        "doc_id",
        _held_out_flag(),
        quality_score(fit_quality_model(spark, docs, data_dir)).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding self-matches."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode_texts(
        read_corpus(spark, data_dir).select("doc_id", "text"), load_tokenizer_model()
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out("doc_id")))
    return identify_language(
        docs.select("doc_id", _held_out_flag(), "text"), model
    ).drop("text")


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document counts and a hash of the remaining bytes."""
    cleaned = remove_repeated_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text"), length=200
    )
    n_bytes = length(as_bytes("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, radius=2
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with its squared distance, the inertias and a centroid hash.

    An inertia that overflows a long is null.
    """
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    points = embeddings.select(
        "vec_id", quantize("embedding", dimensions=64, scale=64).alias("point")
    )
    clustering = cluster_points(points, k=16, rounds=3)
    inertias = clustering.inertias()
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]

    def lookup_by_cluster(values: list) -> Column:
        return collection_literal([str(value) for value in values], "array<string>")[
            col("cluster")
        ]

    return clustering.members.withColumns(
        {
            "cluster_inertia": lookup_by_cluster(inertias).try_cast("long"),
            "inertia": lit(str(sum(inertias))).try_cast("long"),
            "centroid_sha256": lookup_by_cluster(digests),
        }
    )


def dedup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a hash of the remaining text."""
    cleaned = remove_duplicate_windows(
        read_corpus(spark, data_dir).select("doc_id", "text"), window=13
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def _held_out_flag() -> Column:
    return coalesce(is_held_out("doc_id"), lit(False)).alias("held_out")
