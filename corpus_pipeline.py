"""Build a packed training corpus from raw documents: clean, deduplicate, decontaminate, mask secrets, pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema, including any extra
columns. Null texts are treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.decontamination import find_contamination
from shortlist.llm.frames import read_documents, read_table
from shortlist.llm.jaccard_join import drop_near_duplicates
from shortlist.llm.quality import apply_quality_rules
from shortlist.llm.queries import packing_layout
from shortlist.llm.secret_scan import redact_secrets, scan_secrets
from shortlist.session import stage


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules and strip failing lines from the rest. Rows are evaluated independently."""
    return _replace_document_text(
        apply_quality_rules(docs).filter("kept"), F.col("clean_text")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark table in ``sf_dir``. Rows are evaluated independently."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return contamination_df.filter(F.col("n_hit") == 0).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets except widely copied example values. No rows are dropped, and null texts stay null."""
    return _replace_document_text(
        scan_secrets(docs), redact_secrets(F.col("document.text"), F.col("secrets"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and assign each of its chunks a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _replace_document_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text and updating ``n_chars`` if that field exists."""
    document = F.col("document").withField("text", F.col("new_text"))
    if "n_chars" in df.schema["document"].dataType.names:
        document = document.withField("n_chars", F.length("new_text").cast("long"))
    return (
        df.withColumn("new_text", new_text)
        .select(document.alias("document"))
        .select("document.*")
    )
