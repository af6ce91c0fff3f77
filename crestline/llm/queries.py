"""Predefined corpus reports. Each takes ``(spark, data_dir)`` and runs over full tables."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, col, crc32, length, sha2, size

from crestline.llm import personal_data, secret_scan
from crestline.llm.decontamination import find_contamination
from crestline.llm.main_text import extract_main_text
from crestline.llm.near_duplicates import find_near_duplicates
from crestline.llm.packing import pack_documents
from crestline.llm.quality import evaluate_quality
from crestline.llm.repeats import remove_repeated_passages
from crestline.llm.spans import span_summary_columns
from crestline.llm.tables import read_table
from crestline.llm.toxicity import fit_toxicity, score_toxicity
from crestline.operators.skew import broadcast_or_salted_join
from crestline.storage.scratch import materialize


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a shingle similarity of 0.85 and flag those to keep."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the personal data (PII) detected in each document."""
    docs = read_table(spark, data_dir, "documents")
    scanned_df = personal_data.find_personal_data(
        docs, personal_data.bootstrap_tagger(docs)
    )
    return scanned_df.select(
        "doc_id", *span_summary_columns(list(personal_data.PATTERNS))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "by_consensus")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a hash of the remainder."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the credentials detected in each document."""
    scanned_df = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id", *span_summary_columns(list(secret_scan.PATTERNS))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the documents held out.

    Labels provide the positive examples and the class prior. No document is used as a labelled
    negative (positive-unlabelled learning).
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    toxic_ids = labels.filter(col("toxic") == 1).select("doc_id")
    positives_df = materialize(
        broadcast_or_salted_join(docs, toxic_ids, ["doc_id"], how="left_semi")
    )
    prior = labels.select(avg("toxic")).first()[0] or 0.0
    scored_df = score_toxicity(
        docs, fit_toxicity(positives_df, docs.filter(~is_held_out), prior)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


def get_equivalent_sql(query_name: str) -> str:
    """Return a query's equivalent DuckDB SQL, which reads from views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text()
