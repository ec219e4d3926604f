"""Predefined plans that run the corpus operators on the tables in a data directory.

Each plan is a function `(spark, data_dir) -> DataFrame` over full tables. Vocabulary files are
loaded from TOKENIZER_DIR. Where a result can be expressed in SQL, `sql/<plan>.sql` provides an
independent reference implementation in the DuckDB dialect.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from feedmill.llm.cross_entropy import cross_entropy_difference
from feedmill.llm.embedding_dedup import find_embedding_duplicates
from feedmill.llm.jaccard_join import cluster_near_duplicates
from feedmill.llm.packing import pack_documents
from feedmill.llm.quality import REPETITIVE, TOO_SHORT, evaluate_documents
from feedmill.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from feedmill.llm.segmentations import sample_segmentations
from feedmill.llm.tasks import get_tokenizer_path
from feedmill.llm.token_counts import count_tokens
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_plan_sql(name: str) -> str:
    """Return the reference SQL query for the plan `name`."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document to budget a training run."""
    return count_tokens(
        read_corpus_table(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of SECRET_PATTERNS matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct encodings per document for training with subword regularisation."""
    return sample_segmentations(
        read_corpus_table(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate component and link count."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token sequences."""
    return training_pieces(read_corpus_table(spark, data_dir)).drop("ids")


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack `documents` into 4,096-token sequences and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    )
    return pieces.select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "cost", "ids"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high-quality and non-toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    approved = labels.filter((col("quality") == 1) & (col("toxic") == 0))
    targets = materialize(
        approved.select("doc_id", lit(True).alias("approved")).distinct()
    )
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return cross_entropy_difference(
        lookup_join(documents, targets, ["doc_id"], "left"), col("approved")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, `base_failed` (too short or repetitive) and `kept`."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_documents(
        read_corpus_table(spark, data_dir), report=metric_names
    )
    metrics = {name: col(name) for name in metric_names}
    base_failed = TOO_SHORT.rejects(metrics) | REPETITIVE.rejects(metrics)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )
