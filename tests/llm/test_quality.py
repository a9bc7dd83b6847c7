"""Tests for quality rules against Python and SQL references and ground-truth labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedtide.llm import queries
from feedtide.llm.quality import (
    QualityRule,
    assess_quality,
    compile_rules,
    filter_by_quality,
)
from tests.comparing import assert_same_table, sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
    run_sql,
    read_table_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCES = [f"the {' '.join(generate_words(seed, 7))}" for seed in range(10)]
GOOD_TEXT = "\n".join(SENTENCES)


def compute_expected_counts(text: str) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    non_alpha_count = sum(not any(map(str.isalpha, word)) for word in words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        non_alpha_count,
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", "# ", "é\t", "\r\n", "1", "a b a "]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "to and fro " * 100_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    rows = [*enumerate(texts), (1, "a b"), (1, "a b"), (None, "no id")]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_letterless_words",
    )
    expected = [(doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows]
    assert collect_rows(
        assess_quality(documents(spark, rows)), "doc_id", *columns
    ) == sort_rows(expected)
    assert assess_quality(documents(spark, [])).count() == 0


def test_each_rule_flags_only_its_target_defect(spark):
    # Deliberately corrupted variants of a synthetic text.
    bad_text_by_rule = {
        "n_words": SENTENCES[0],
        "mean_word_length": "\n".join(f"{line}{'o' * 60}" for line in SENTENCES),
        "symbols_per_word": GOOD_TEXT.replace("\n", "##\n"),
        "letterless_word_share": f"{GOOD_TEXT} {' '.join(map(str, range(30)))}",
        "capital_share": GOOD_TEXT.upper(),
        "stop_word_share": GOOD_TEXT.replace("the ", ""),
        "repeat_word_share": " ".join(SENTENCES * 2),
        "dup_line_share": "\nmenu\n".join(SENTENCES),
        "bullet_line_share": "\n".join(f"• {line}" for line in SENTENCES),
        "ellipsis_line_share": GOOD_TEXT.replace("\n", "...\n"),
    }
    docs_df = documents(spark, enumerate([GOOD_TEXT, *bad_text_by_rule.values()]))
    expected = [
        (0, [], True),
        *((doc_id, [rule], False) for doc_id, rule in enumerate(bad_text_by_rule, 1)),
    ]
    assert (
        collect_rows(assess_quality(docs_df), "doc_id", "failed_rules", "kept")
        == expected
    )
    assert collect_rows(filter_by_quality(docs_df)) == collect_rows(docs_df)[:1]


def test_thresholds_are_inclusive_and_require_known_metric(spark):
    docs_df = documents(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    assert collect_rows(
        filter_by_quality(docs_df, [QualityRule("n_words", 2, 3)]), "doc_id"
    ) == [(1,), (2,)]
    assert filter_by_quality(docs_df, []).count() == 4
    with pytest.raises(ValueError, match="no measure"):
        compile_rules(F.col("text"), [QualityRule("beauty", least=1)])


def test_query_matches_reference_sql_and_labels(spark, corpus_dir):
    results = queries.quality_verdicts(spark, corpus_dir).toArrow()
    expected = run_sql(queries.load_sql("quality_counts"), corpus_dir)
    assert_same_table(results.select(expected.column_names), expected)
    labels = dict(read_table_rows(corpus_dir, "labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in results.to_pylist()
        if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labeled_rows
    ) > 0.97 * len(labeled_rows)


def test_plan_has_no_shuffle_or_python_udf(spark, corpus_dir):
    plan = get_executed_plan(
        assess_quality(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
