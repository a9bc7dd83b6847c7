"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.corpus import read_corpus
from feedtide.llm.decontamination import drop_contaminated
from feedtide.llm.language import filter_by_language, train_text_model
from feedtide.llm.near_duplicates import drop_near_duplicates
from feedtide.llm.packing import pack_documents
from feedtide.llm.pii import sanitise_documents
from feedtide.llm.queries import BYTE_VOCABULARY, SEQUENCE_END_ID, SEQUENCE_TOKENS
from feedtide.llm.vocabulary import Vocabulary
from feedtide.session import open_session
from feedtide.storage.scratch import MaterializedFrame


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently classified as a labelled corpus language, such as empty ones."""
    return filter_by_language(docs, train_text_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an exact or fuzzy ten-word match to a benchmark item, or a full match to a shorter item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, then recompute ``n_chars``. No documents are dropped."""
    return sanitise_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token training sequence."""
    return pack_documents(
        docs, Vocabulary.load(BYTE_VOCABULARY), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", sanitise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = MaterializedFrame(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and lay it out in training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents and benchmark tables"
    )
    parser.add_argument(
        "output_dir",
        help="new folder that gets each stage's result under the stage's name",
    )
    args = parser.parse_args()
    spark = open_session("corpus-pipeline")
    docs = read_corpus(spark, args.data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, args.data_dir).write.parquet(f"{args.output_dir}/{name}")
        docs = spark.read.parquet(f"{args.output_dir}/{name}")


if __name__ == "__main__":
    main()
