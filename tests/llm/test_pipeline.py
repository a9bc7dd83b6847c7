"""End-to-end tests for the five-stage pipeline, using a corpus with one test case per stage."""

from __future__ import annotations

import corpus_pipeline
from feedtide.llm.corpus import SCHEMAS, read_corpus
from feedtide.llm.queries import BYTE_VOCABULARY
from feedtide.llm.vocabulary import Vocabulary
from feedtide.storage.scratch import materialize
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import generate_words
from tests.llm.test_packing import reference_pieces


def text(seed: int, word_count: int = 300) -> str:
    return " ".join(generate_words(seed, word_count))


def write_corpus(spark, output_dir, texts: dict[int, str | None]) -> str:
    rows = [
        (doc_id, body, "xx", "site", len(body or "")) for doc_id, body in texts.items()
    ]
    for name, table_rows in (("documents", rows), ("benchmark", [(1, text(9, 20))])):
        make_df(spark, table_rows, SCHEMAS[name]).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic. Its context words also occur elsewhere, so they are not revealing terms.
    email_body = f"{text(1, 30)} {text(5)}"
    texts = {
        1: text(1),
        2: None,
        3: f"{text(1)} again",
        4: f"{text(4)} {text(9, 20)}",
        5: f"ann@example.org {email_body}",
    }
    data_dir = write_corpus(spark, tmp_path, texts)
    docs_df = original_df = read_corpus(spark, data_dir, "documents")
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        assert collect_rows(docs_df, "doc_id") == [(doc_id,) for doc_id in expected_ids]
    expected_docs = [(1, text(1)), (5, f"[EMAIL] {email_body}")]
    assert collect_rows(docs_df) == [
        (doc_id, body, "xx", "site", len(body)) for doc_id, body in expected_docs
    ]
    layout_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert collect_rows(layout_df, *layout_df.columns[:5]) == reference_pieces(
        expected_docs, Vocabulary.load(BYTE_VOCABULARY), 1024
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    layout_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))
    assert layout_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert layout_df.count() == 0
