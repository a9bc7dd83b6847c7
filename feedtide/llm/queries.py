"""Predefined queries over the corpus tables. Each takes a SparkSession and a data directory.

Where result columns can be computed exactly in plain SQL, the ``sql`` directory has a DuckDB equivalent.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.corpus import read_corpus
from feedtide.llm.decontamination import find_contamination
from feedtide.llm.language import (
    extract_declared_language,
    identify_languages,
    train_text_model,
    extract_visible_text,
)
from feedtide.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from feedtide.llm.packing import pack_documents
from feedtide.llm.pii import PII_DETECTORS, find_personal_data
from feedtide.llm.quality import assess_quality
from feedtide.llm.token_counts import count_tokens
from feedtide.llm.token_files import read_token_files, write_token_files
from feedtide.llm.vocabulary import Vocabulary
from feedtide.storage.scratch import create_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024
FILE_END_ID = 1
SEQUENCE_END_ID = 2


def load_sql(name: str) -> str:
    """Load the SQL statement from ``sql/<name>.sql``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, with the spans of the PII and of the terms that reveal it.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` is a hash of that list excluding the term spans.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in PII_DETECTORS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "term")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("term"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"), Vocabulary.load(WORD_VOCABULARY)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_whole"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and failed rules. ``base_failed`` means too short or too repetitive."""
    return assess_quality(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["n_words", "repeat_word_share"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document chunk."""
    documents = read_corpus(spark, data_dir, "documents")
    return pack_documents(
        documents, Vocabulary.load(BYTE_VOCABULARY), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (80% word bigram overlap) and whether it is the one to keep."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    Pages use their HTML and URL as additional signals. Documents have no HTML, and their source is used as the host.
    """
    documents = read_corpus(spark, data_dir, "documents")
    pages = read_corpus(spark, data_dir, "pages").select(
        "page_id",
        extract_visible_text(F.col("html")).alias("text"),
        F.col("url").alias("source"),
        extract_declared_language(F.col("html")).alias("declared"),
    )
    combined = documents.select("doc_id", "text", "source").unionByName(
        pages, allowMissingColumns=True
    )
    input_cols = (
        F.struct("doc_id", "page_id"),
        F.col("text"),
        F.col("source"),
        F.col("declared"),
    )
    predictions = identify_languages(combined, train_text_model(documents), *input_cols)
    return predictions.select(
        "key.*", "language", "confidence", "text_language", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a hash of the matched item ids."""
    contamination = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each document's offset and checksum."""
    output_dir = str(create_scratch_folder(spark, "tokens"))
    write_token_files(
        read_corpus(spark, data_dir, "documents"),
        Vocabulary.load(WORD_VOCABULARY),
        output_dir,
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
