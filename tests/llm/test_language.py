"""Tests for language identification: each signal on two synthetic languages, and held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedtide.llm import queries
from feedtide.llm.corpus import read_corpus
from feedtide.llm.language import (
    extract_declared_language,
    identify_languages,
    filter_by_language,
    train_text_model,
    extract_visible_text,
)
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    documents,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)

# The two languages are symmetric and share one word, so that word carries no signal.
SHARED = "wyz"
CONSONANT_SWAP = str.maketrans("bcdfghklmnprst", "tsrpnmlkhgfdcb")


def generate_text(language: str, seed: int, num_words: int = 30) -> str:
    text = " ".join([*generate_words(seed, num_words, "ba ce di fo gu ha"), SHARED])
    return text if language == "aa" else text.translate(CONSONANT_SWAP)


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (generate_text(language, seed), language)
        for language in ("aa", "bb")
        for seed in range(20)
    ]
    return train_text_model(
        make_df(
            spark,
            [*labelled, (None, "aa"), ("unlabelled", None)],
            "text string, lang string",
        )
    )


def predict_languages(spark, model, rows) -> dict:
    pages = with_conflicting_columns(
        make_df(
            spark, rows, "name string, text string, address string, declared string"
        )
    )
    predictions = identify_languages(
        pages, model, *map(F.col, ["name", "text", "address", "declared"])
    ).collect()
    assert len(predictions) == len(rows)
    return {
        row.key: row.language if row.kept else None for row in predictions if row.key
    }


def test_host_domain_suffix_and_markup_each_resolve_ambiguous_text(either_spark, model):
    hosts_by_language = {
        "aa": ["one.example.xa", "a.mixed.xc", "x.shop.co.xd"],
        "bb": ["two.example.xb", "b.mixed.xc", "y.inn.co.xd"],
    }
    context_rows = [
        (None, generate_text(language, seed), f"https://{host}/{seed}", language)
        for language, hosts in hosts_by_language.items()
        for host in hosts
        for seed in range(40)
    ]
    cases = [
        ("host aa", SHARED, "HTTP://user@A.mixed.xc:8080/", None),
        ("host bb", SHARED, "//b.mixed.xc.", None),
        ("domain aa", SHARED, "http://new.shop.co.xd/", None),
        ("domain bb", SHARED, "http://new.inn.co.xd/", None),
        ("suffix aa", SHARED, "http://new.xa/", None),
        ("suffix bb", SHARED, "http://new.xb/", None),
        ("markup aa", SHARED, None, "aa"),
        ("markup bb", SHARED, None, "bb"),
        (
            "text against all else bb",
            generate_text("bb", 99),
            "http://one.example.xa/",
            "aa",
        ),
    ]
    no_signal_cases = [("nothing", SHARED, "http://new.xe/", None)]
    expected = {name: name[-2:] for name, *_ in cases} | {"nothing": None}
    assert (
        predict_languages(either_spark, model, context_rows + cases + no_signal_cases)
        == expected
    )


def test_ignores_language_declared_by_every_page(spark, model):
    context_rows = [
        (None, generate_text(lang, seed), None, "aa")
        for lang in ("aa", "bb")
        for seed in range(100)
    ]
    assert predict_languages(
        spark, model, [*context_rows, ("asked", SHARED, None, "aa")]
    ) == {"asked": None}


def test_keeps_only_documents_identified_as_target_language(spark, model):
    valid = [
        (1, generate_text("aa", 1).upper()),
        (1, generate_text("aa", 1).upper()),
        (None, generate_text("aa", 2, 300_000)),
    ]
    other_language = [(2, generate_text("bb", 3))]
    invalid = [
        (1, None),
        (3, ""),
        (4, "12 + 34 = 46"),
        (5, "Совсем другой язык и письмо"),
        (None, "?!"),
    ]
    corpus = documents(spark, valid + other_language + invalid).withColumn(
        "source", F.lit(None).cast("string")
    )
    result = filter_by_language(corpus, model, wanted=["aa"])
    assert collect_rows(result.drop("source")) == collect_rows(documents(spark, valid))


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained = train_text_model(make_df(spark, [], "text string, lang string"))
    assert predict_languages(spark, untrained, [("any", "some words", None, "aa")]) == {
        "any": None
    }
    assert predict_languages(spark, model, []) == {}


def test_duplicates_do_not_affect_training_sample(spark):
    def train_weights(rows):
        return train_text_model(
            make_df(spark, rows, "text string, lang string"), max_examples=5
        ).weights

    labelled = [
        (generate_text(language, seed), language)
        for language in ("aa", "bb")
        for seed in range(30)
    ]
    assert (
        train_weights(labelled + labelled[:1] * 3_000) == train_weights(labelled)
    ).all()


def test_extracts_declared_language_and_visible_text(spark):
    pages = {
        "<HTML class=x LANG='De-CH'><p>Hallo</p>": ("de", ["Hallo"]),
        '<html xml:lang="fr"><script>a = "<p>"</script>un<!-- no -->&amp;deux<style>p {': (
            "fr",
            ["un", "deux"],
        ),
        '<html data-lang="es"><p lang="en">1 < 2': (None, ["1", "<", "2"]),
    }
    html = F.col("html")
    df = make_df(spark, [(page,) for page in pages], "html string")
    result = df.select(
        html, extract_declared_language(html), extract_visible_text(html)
    )
    assert {
        page: (declared, text.split()) for page, declared, text in result.collect()
    } == pages


def test_held_out_accuracy(spark, corpus_dir):
    corpus = read_corpus(spark, corpus_dir, "documents")
    trained = train_text_model(corpus.filter("doc_id % 2 = 0"), max_examples=40)
    predictions = identify_languages(
        corpus.filter("doc_id % 2 = 1"),
        trained,
        *map(F.col, ["lang", "text", "source"]),
    )
    is_correct = F.col("kept") & (F.col("language") == F.col("key"))
    assert predictions.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.99


def test_query_covers_all_documents_and_pages(spark, corpus_dir):
    predictions = queries.languages(spark, corpus_dir).collect()
    for table, key in (("documents", "doc_id"), ("pages", "page_id")):
        actual_ids = [(row[key],) for row in predictions if row[key] is not None]
        assert sorted(actual_ids) == sorted(read_table_rows(corpus_dir, table, key))
    assert sum(row.kept for row in predictions) > 0.99 * len(predictions)
