"""Run each corpus operator on a full table in a data directory and summarize the output for easy comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.copied_passages import remove_copied_passages
from shortlist.llm.decontamination import find_contamination
from shortlist.llm.extraction import extract_main_text
from shortlist.llm.frames import read_documents, read_table
from shortlist.llm.jaccard_join import cluster_near_duplicates
from shortlist.llm.license_scan import scan_licenses
from shortlist.llm.license_templates import COMMON_LICENSE_NAMES, LICENSE_TEMPLATES
from shortlist.llm.packing import pack_sequences, tokenize_and_chunk
from shortlist.llm.quality import LINE_RULES, apply_quality_rules
from shortlist.llm.repeated_bytes import remove_repeated_bytes
from shortlist.llm.secret_scan import EXAMPLE, GENERIC_RULES, LIVE, scan_secrets
from shortlist.llm.token_files import read_token_files, write_token_files
from shortlist.llm.tokens import default_tokenizer_path
from shortlist.session import create_temp_dir
from shortlist.sources.inputs import repartition_if_needed

EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
FILE_TOKENIZER = "word_bpe_49k.json"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and line statistics, and whether it passes the quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, treating its source as the owner and the document as the repository.

    The per-kind counts and ``base_sha256`` cover the generic rules. ``spans`` also includes known credential formats.
    """
    kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir), keep=["doc_id"]).select(
        "document.doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and best match score. The base columns cover the four common license names."""
    common_template_ids = [
        LICENSE_TEMPLATES.index(template) for template in COMMON_LICENSE_NAMES
    ]
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(common_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_documents(spark, data_dir), keep=["doc_id"]).select(
        "document.doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which benchmark items it matches."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by 200-byte substring deduplication, and a hash of the remainder."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "document.doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def copied_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document as 13-grams seen in earlier documents, and a hash of the remainder."""
    return remove_copied_passages(read_documents(spark, data_dir)).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count, using a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(
        repartition_if_needed(read_table(spark, data_dir, "pages"))
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report the sequence and offset of each document chunk when packed into 1024-token sequences."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_path)


def packing_layout(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack ``docs_df`` into sequences, replacing each chunk's token IDs with a checksum."""
    tokenizer_path = tokenizer_path or default_tokenizer_path(PACKING_TOKENIZER)
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pack_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_file_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and report each document.

    If ``folder`` is omitted, the files go to a temporary directory that is deleted when the application exits.
    """
    folder = folder or create_temp_dir(spark).path
    tokenizer_path = tokenizer_path or default_tokenizer_path(FILE_TOKENIZER)
    write_token_files(
        read_documents(spark, data_dir), folder, tokenizer_path, EOS_TOKEN_ID
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
