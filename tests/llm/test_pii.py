"""Tests for detecting and redacting PII and revealing terms. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from feedtide.llm import queries
from feedtide.llm.pii import (
    Detector,
    RedactionPolicy,
    find_personal_data,
    find_revealing_terms,
    sanitise_documents,
)
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_table_rows


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    checksum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


# Two names co-occur with one email address. Only the first shares its prefix with other words.
PII_DOCUMENTS = [
    (1, "write to Marlow Zyxon at mz@example.org today"),
    (2, "Marlow Zyxon has MZ@example.org at home"),
    (3, "today mz@example.org has Zyxon, Marlow"),
    (4, "😀 zyxon has marlow at home"),
    *((doc_id, "write to market today at home has") for doc_id in range(5, 100)),
]


def test_detectors_match_reference_patterns(spark):
    rng = random.Random(2)
    fragments = [
        *"a._-+@ ()é😀\n",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2",
        ".3.4",
        "4111 1111-11111111",
        "+1 (555) 010",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.999.5.6.7.8",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1_500)
    ]
    rows = [*enumerate(texts), (1, "a@b.c"), (1, "a@b.c"), (None, "10.0.0.1")]
    results = find_personal_data(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "term"])
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_spans(text or "")) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, *_ in spans} == set(PII_RULES)


def test_disclosure_is_mutual_information_over_information_content(spark):
    disclosure = pytest.approx(math.log(99 * 3 / (3 * 4)) / math.log(99 / 3))
    assert collect_rows(find_revealing_terms(documents(spark, PII_DOCUMENTS))) == [
        ("marlow", disclosure, True, "mar*"),
        ("zyx*", disclosure, True, "[REMOVED]"),
        ("zyxon", disclosure, True, "[REMOVED]"),
    ]
    assert (
        find_revealing_terms(
            documents(spark, PII_DOCUMENTS), RedactionPolicy(max_disclosure=0.95)
        ).count()
        == 0
    )


def test_redacts_established_terms_globally_and_others_only_near_pii(either_spark):
    single_context_rows = [*[(200, "Quill has 10.0.0.7")] * 3, (201, "a quill")]
    edge_case_rows = [
        (None, "\ufeff+4222222222222\ufeff today"),
        (300, None),
        (301, ""),
    ]
    original_df = documents(
        either_spark, PII_DOCUMENTS + single_context_rows + edge_case_rows
    )
    expected = [
        (1, "write to mar* [REMOVED] at [EMAIL] today"),
        (2, "mar* [REMOVED] has [EMAIL] at home"),
        (3, "today [EMAIL] has [REMOVED], mar*"),
        (4, "😀 [REMOVED] has mar* at home"),
        *PII_DOCUMENTS[4:],
        *[(200, "[REMOVED] has [IP]")] * 3,
        (201, "a quill"),
        (None, "\ufeff[PHONE]\ufeff today"),
        *edge_case_rows[1:],
    ]
    sanitised_df = sanitise_documents(original_df)
    assert sanitised_df.columns == original_df.columns
    assert collect_rows(sanitised_df) == collect_rows(documents(either_spark, expected))


FILLER = "write to market today at home " * 5


def test_redacts_name_far_from_pii_but_keeps_single_context_terms(spark):
    email_rows = [
        (doc_id, f"Zyxon {word} {FILLER}mz@example.org")
        for doc_id, word in enumerate(["oak", "elm", "fir"])
    ]
    duplicate_rows = [(3, f"Quill {FILLER}10.0.0.7")] * 3
    other_rows = [(4, "ask zyxon"), *((doc_id, FILLER) for doc_id in range(5, 100))]
    rows = email_rows + duplicate_rows + other_rows
    expected = [
        (
            doc_id,
            re.sub("[Zz]yxon", "[REMOVED]", text)
            .replace("mz@example.org", "[EMAIL]")
            .replace("10.0.0.7", "[IP]"),
        )
        for doc_id, text in rows
    ]
    assert collect_rows(
        find_personal_data(documents(spark, rows)), "doc_id", "sanitised"
    ) == sort_rows(expected)


def reference_revealing_terms(
    texts: list[str], policy: RedactionPolicy
) -> dict[str, tuple[float, bool]]:
    def extract_terms(words: list[re.Match]) -> set[str]:
        return {word[0] for word in words} | {
            f"{word[0][:3]}*" for word in words if len(word[0]) > 3
        }

    doc_frequency = Counter()
    nearby_pairs = set()
    context_chars = policy.context_chars
    docs_by_entity = defaultdict(set)
    docs_by_pair = defaultdict(set)
    contexts_by_pair = defaultdict(set)
    for doc_id, text in enumerate(texts):
        words, spans_by_entity = list(re.finditer("[a-z0-9]+", text)), defaultdict(list)
        doc_frequency.update(extract_terms(words))
        for _, start, end in reference_spans(text):
            spans_by_entity[text[start:end]].append((start, end))
        for entity, spans in spans_by_entity.items():
            docs_by_entity[entity].add(doc_id)
            candidates_per_span = [
                [word for word in words if word.end() <= start or word.start() >= end]
                for start, end in spans
            ]
            contexts = [
                [
                    word
                    for word in candidates
                    if word.start() >= start - context_chars
                    and word.end() <= end + context_chars
                ]
                for candidates, (start, end) in zip(candidates_per_span, spans)
            ]
            non_entity_words = [
                word
                for word in words
                if all(word in candidates for candidates in candidates_per_span)
            ]
            for term in extract_terms(sum(contexts, non_entity_words)):
                term_contexts = [
                    context for context in contexts if term in extract_terms(context)
                ]
                nearby_pairs.update([(entity, term)] if term_contexts else [])
                docs_by_pair[entity, term].add(doc_id)
                contexts_by_pair[entity, term].update(
                    tuple(word[0] for word in context)
                    for context in term_contexts or [words]
                )
    revealing_terms = {}
    for (entity, term), doc_ids in docs_by_pair.items():
        disclosure = 1 + math.log(len(doc_ids) / doc_frequency[term]) / math.log(
            len(texts) / len(docs_by_entity[entity])
        )
        is_established = (
            min(len(doc_ids), len(contexts_by_pair[entity, term]))
            >= policy.min_contexts
        )
        if disclosure >= policy.max_disclosure and (
            is_established or (entity, term) in nearby_pairs
        ):
            previous_max, was_established = revealing_terms.get(term, (0, False))
            revealing_terms[term] = (
                max(previous_max, disclosure),
                was_established or is_established,
            )
    return revealing_terms


def test_counts_term_entity_cooccurrence_at_document_level(either_spark):
    rng = random.Random(5)
    texts = [
        f"zyxon {FILLER * (i > 1)}mz@example.org {FILLER * i}" for i in range(1, 9)
    ]
    for _ in range(150):
        person_id = rng.randrange(30)
        other_id = rng.randrange(30)
        rare_words = [f"u{person_id}@example.org"] * 2 + [
            f"10.0.0.{person_id}",
            f"u{person_id}",
            f"{person_id}name",
            f"{other_id}name",
        ]
        words = FILLER.split() * 3 + rng.sample(rare_words, rng.randrange(6))
        texts += [" ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 1, 3])
    texts += [FILLER] * 500
    expected = reference_revealing_terms(texts, RedactionPolicy())
    assert expected["zyxon"] == (1, True)
    results = find_revealing_terms(documents(either_spark, enumerate(texts))).collect()
    assert {
        row.term: (pytest.approx(row.disclosure), row.is_established) for row in results
    } == expected


def test_redacts_custom_phrases(spark):
    rows = [(1, "Grey Fever and quorin"), (2, "quorin and grey fever")]
    rows += [(doc_id, "and fever") for doc_id in range(3, 9)]
    policy = RedactionPolicy([Detector.of_phrases("illness", ["grey fever"])])
    sanitised = dict(
        collect_rows(
            find_personal_data(documents(spark, rows), policy), "doc_id", "sanitised"
        )
    )
    assert sanitised == dict(rows) | {
        1: "[ILLNESS] and [REMOVED]",
        2: "[REMOVED] and [ILLNESS]",
    }


def test_handles_long_character_runs_and_many_matches(spark):
    long_text = f"{'a' * 300_000} {'7' * 300_000} x@{'b.' * 50_000}c"
    pii_df = find_personal_data(
        documents(spark, [(1, long_text), (2, "é 1.2.3.4; " * 5_000)])
    )
    sanitised = dict(collect_rows(pii_df, "doc_id", "sanitised"))
    assert sanitised[1] == long_text.partition("x@")[0] + "[EMAIL]"
    assert sanitised[2].count("[IP]") == 5_000


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


def test_query_reports_all_pii_spans(spark, corpus_dir):
    texts = dict(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    results = queries.personal_data(spark, corpus_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.spans.startswith(formatted_spans)
