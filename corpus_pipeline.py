"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return the document columns; extra input columns are ignored.

Every stage tolerates malformed rows and returns empty output for empty input. Null text is treated
as empty, which only the quality rules reject. Quality filtering, decontamination and the secret
scan evaluate each row independently. Near-dedup and packing skip rows with a null ``doc_id`` and
deduplicate by ``doc_id``, keeping the lexicographically greatest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from crestline.llm.decontamination import find_contamination
from crestline.llm.near_duplicates import drop_near_duplicates
from crestline.llm.packing import pack_documents
from crestline.llm.quality import evaluate_quality
from crestline.llm.secret_scan import redact_secrets
from crestline.llm.tables import read_table
from crestline.storage.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or inconsistent with their language."""
    return evaluate_quality(docs).filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (shingle similarity threshold 0.8)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    flagged_docs = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_docs.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents, updating ``n_chars`` for changed text."""
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, col("text").alias("before"))
    )
    new_length = when(col("text") != col("before"), length("text").cast("long"))
    return redacted.withColumn("n_chars", coalesce(new_length, "n_chars")).drop(
        "before"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
