"""End-to-end tests for each corpus CLI command, from its arguments to its output directory."""

from __future__ import annotations

import pytest

from feedtide.llm import __main__ as command_line
from feedtide.llm.corpus import SCHEMAS
from feedtide.llm.queries import BYTE_VOCABULARY
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import generate_words
from tests.llm.test_warc import response, revisit

SAMPLE_TEXT = " the ".join(generate_words(1, 40))
TOKENIZER_ARG = f"--tokenizer={BYTE_VOCABULARY}"
TABLES = {
    "documents": [
        (1, SAMPLE_TEXT, "xx", "site"),
        (2, SAMPLE_TEXT, "xx", "site"),
        (3, "7", None, None),
    ],
    "benchmark": [(1, "7")],
    "conversations": [(5, 0, "user", "hello")],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, rows in TABLES.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(str(input_dir / name))
    url = "http://example.org/"
    (input_dir / "crawl.warc").write_bytes(response("r", url, 0) + revisit("v", url, 1))
    return input_dir


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        (
            "sanitise {0}/documents {1} --protect 7",
            "text",
            ["[PROTECTED]", SAMPLE_TEXT, SAMPLE_TEXT],
        ),
        ("filter-quality {0}/documents {1}", "doc_id", [1, 2]),
        ("filter-languages {0}/documents {1} --languages xx", "doc_id", [1, 2]),
        ("deduplicate {0}/documents {1}", "doc_id", [1, 3]),
        ("decontaminate {0}/documents {1} --benchmark={0}/benchmark", "doc_id", [1, 2]),
        ("format-chats {0}/conversations {1}", "conv_id", [5]),
        (
            "format-chats {0}/conversations {1} --token-column=conv_id --history-turns=0",
            "n_tokens",
            [10],
        ),
        ("resolve-revisits {0}/crawl.warc {1}", "payload", [b"page"]),
        (
            f"count-tokens {{0}}/documents {{1}} {TOKENIZER_ARG}",
            "n_bytes",
            [1, len(SAMPLE_TEXT), len(SAMPLE_TEXT)],
        ),
        (
            f"pack {{0}}/documents {{1}} {TOKENIZER_ARG} --end-id=2",
            "size(lengths)",
            [3],
        ),
        (
            f"write-tokens {{0}}/documents {{1}} {TOKENIZER_ARG} --end-id=2",
            "sum(n_documents)",
            [3],
        ),
    ],
)
def test_command_writes_expected_output(
    spark, inputs, tmp_path, monkeypatch, line, column, expected
):
    monkeypatch.setattr(command_line, "open_session", lambda master: spark)
    command_line.main([arg.format(inputs, tmp_path / "out") for arg in line.split()])
    output_df = spark.read.parquet(
        str(tmp_path / "out"), recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert collect_rows(output_df.selectExpr(f"{column} AS value")) == [
        (value,) for value in expected
    ]
