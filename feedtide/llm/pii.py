"""Removing personal data, and the terms that would give it away, with built-in functions alone.

Masking an address is not enough if the surname that always stands beside it stays. Following Sánchez and
Batet, "C-sanitized" (2016), a term ``t`` discloses the share ``PMI(c; t) / IC(c)`` of the information in a
protected entity ``c``, with both estimated from counts over the whole corpus. A term that discloses too much
of any entity is generalised, or removed if its generalisation would disclose too much as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.evaluation import evaluate_once, let
from feedtide.llm.corpus import LookupTable, row_key, sanitize_utf8
from feedtide.llm.spans import find_all, coalesce_array, prefix_scan, with_slicer
from feedtide.operators.skew import lookup_join
from feedtide.storage.scratch import MaterializedFrame

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHARACTER}+"
_REDACTION_PLACEHOLDER = "[REMOVED]"
_KEPT_CHARACTERS = 3


@dataclass(frozen=True)
class Detector:
    """One kind of protected entity: the matches of a pattern that pass a test.

    Matches with the same ``identity`` are the same entity. A text without the string ``clue`` is not searched.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower
    clue: str = ""

    @classmethod
    def of_phrases(cls, kind: str, phrases: Iterable[str]) -> Detector:
        """Protect given words or phrases, such as names or diagnoses, in any case."""
        choices = (
            "|".join(
                map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
            )
            or "(?!)"
        )
        return cls(
            kind, f"(?iu)(?<!{_TERM_CHARACTER})(?:{choices})(?!{_TERM_CHARACTER})"
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_weight(character: Column, place: Column) -> Column:
        product = character.cast("int") * (1 + place % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weights = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_weight)
    checksum = F.aggregate(weights, F.lit(0), lambda total, weight: total + weight)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Lookbehinds and possessive quantifiers change no match here. They keep long runs of letters or digits
# from costing quadratic time or overflowing the stack.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
        clue="+",
    ),
)


def by_prefix(term: Column) -> Column:
    """Generalise a term to its first three characters, as postal codes are; null if it has no more."""
    return F.when(
        F.length(term) > _KEPT_CHARACTERS,
        F.concat(F.substring(term, 1, _KEPT_CHARACTERS), F.lit("*")),
    )


@dataclass(frozen=True)
class RedactionPolicy:
    """What to protect, and how strictly.

    A term occurs with an entity if a document holds both, however far apart, and the term is no part of the
    entity. It is revealing if it discloses ``max_disclosure`` or more of the entity, where 1 means that it occurs
    nowhere else, and it either lies within ``context_chars`` of it somewhere or is established. An established term
    occurs with its entity in ``min_contexts`` documents and as many wordings: copies of one passage are no
    evidence. The wording is that of the entity's context if the term lies in it, and else that of the document.
    A document with any protected entity loses all revealing terms, and other documents only the established ones.
    ``generalise`` maps a lower-case term to the name of a wider class, or to null.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    max_disclosure: float = 0.9
    min_contexts: int = 3
    context_chars: int = 100
    generalise: Callable[[Column], Column] = by_prefix


def _build_span(kind: str, match: Column, replacement: Column) -> Column:
    fields = {
        "kind": F.lit(kind),
        "start": match["start"],
        "end": match["end"],
        "replacement": replacement,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _detect_entities(
    text: Column,
    policy: RedactionPolicy,
    describe: Callable[[Detector, Column], Column],
) -> Column:
    """A description of each accepted match, by detector and then by place."""

    def found_by(detector: Detector) -> Column:
        accepted = F.filter(
            find_all(text, detector.pattern),
            lambda match: detector.accepts(match["value"]),
        )
        described = F.transform(accepted, lambda match: describe(detector, match))
        return coalesce_array(F.when(text.contains(detector.clue), described))

    return F.concat(*map(found_by, policy.detectors))


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)


def _get_term_forms(word: Column, policy: RedactionPolicy) -> Column:
    """A word's term and that term's generalisation, which is counted like a term."""
    return F.array(F.lower(word), policy.generalise(F.lower(word)))


def _get_all_term_forms(words: Column, policy: RedactionPolicy) -> Column:
    return F.flatten(F.transform(words, lambda word: _get_term_forms(word, policy)))


def _find_texts_with_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """For each text that holds an entity: the number of its ``row``, its ``mentions``, ``words`` and ``wording``.

    A mention has its ``entity``, the words of its ``context`` and hashes of its ``own`` terms, which it overlaps.
    """
    text, reach = F.col("text"), policy.context_chars

    def named(detector: Detector, match: Column) -> Column:
        return match.withField(
            "name",
            F.concat_ws(":", F.lit(detector.kind), detector.identity(match["value"])),
        )

    def in_context(
        between: Callable[[Column, Column], Column], match: Column
    ) -> Column:
        # The text is padded. One more character is read on each side, and a term that touches it is out of reach.
        before = between(match["start"], match["start"] + reach + 1)
        after = between(match["end"] + reach + 1, match["end"] + 2 * (reach + 1))
        around = F.regexp_replace(
            F.concat_ws(" ", before, after), rf"\A{_TERM_PATTERN}|{_TERM_PATTERN}\z", ""
        )
        head = F.regexp_extract(before, rf"{_TERM_PATTERN}\z", 0)
        tail = F.regexp_extract(after, rf"\A{_TERM_PATTERN}", 0)
        own = _get_all_term_forms(
            _extract_terms(F.concat(head, match["value"], tail)), policy
        )
        # Only digests of the entity are stored, and the text's words are sorted so that they do not spell it out.
        return F.struct(
            F.unhex(F.md5(match["name"])).alias("entity"),
            _extract_terms(around).alias("context"),
            F.transform(own, lambda term: F.xxhash64(term)).alias("own"),
        )

    def all_in_context(matches: Column) -> Column:
        padding = F.lit(" " * (reach + 1))
        padded = F.concat(padding, text, padding)
        found = with_slicer(
            padded,
            lambda between: F.transform(
                matches, lambda match: in_context(between, match)
            ),
        )
        return F.when(F.size(matches) > 0, found)

    return (
        texts.withColumn(
            "mentions",
            evaluate_once(let(_detect_entities(text, policy, named), all_in_context)),
        )
        .filter(F.col("mentions").isNotNull())
        .withColumn("words", _extract_terms(text))
        .select(
            "row",
            "mentions",
            F.sort_array("words").alias("words"),
            _hash_words("words").alias("wording"),
        )
    )


def _hash_words(words: str) -> Column:
    return F.xxhash64(F.lower(F.concat_ws(" ", words)))


def _explode_terms(
    rows: DataFrame, words: Column, policy: RedactionPolicy, *kept: str
) -> DataFrame:
    """The ``kept`` columns with a ``term`` for each form of each word."""
    each_word = rows.select(*kept, F.explode(words).alias("word"))
    return each_word.select(
        *kept, F.explode(_get_term_forms(F.col("word"), policy)).alias("term")
    ).dropna(subset="term")


def _disclosure_score(document_count: int, with_both: str = "with_both") -> Column:
    information = F.log(document_count / F.col("with_entity"))
    return F.try_divide(
        information + F.log(F.col(with_both) / F.col("with_term")), information
    )


def _find_candidate_pairs(
    holders: DataFrame, document_count: int, policy: RedactionPolicy
) -> MaterializedFrame:
    """``(term, with_entity, with_both, is_established)`` for each entity and each term that may reveal it.

    The commoner a term, the less it discloses. So a term that is harmless going by its number of holders alone is
    harmless in the corpus too.
    """
    use = ["entity", "row", "term"]
    mentions = holders.select("row", "wording", F.inline("mentions"))
    contexts = mentions.withColumn("wording", _hash_words("context"))
    near = _explode_terms(
        contexts, F.array_distinct("context"), policy, "entity", "row", "wording"
    )
    own = (
        mentions.select("entity", "row", F.explode("own").alias("hash"))
        .groupBy("entity", "row", "hash")
        .count()
    )
    entities = mentions.select("entity", "row", "wording").distinct()
    # A context also has the rest of a word that its entity cuts through, which is no word of the text.
    vocabulary = F.array_distinct(
        _get_all_term_forms(
            F.array_union("words", F.flatten("mentions.context")), policy
        )
    )
    held = holders.select(F.explode(vocabulary).alias("term")).dropna()

    def recurs(count: str) -> Column:
        # What only one document has is either counted as near or cannot be established.
        return F.col(count) >= min(policy.min_contexts, 2)

    with (
        LookupTable(
            held.groupBy("term").agg(F.count("*").alias("with_term"))
        ) as term_counts,
        LookupTable(
            entities.groupBy("entity").agg(F.count("*").alias("with_entity"))
        ) as entity_counts,
        LookupTable(
            entity_counts.join(entities, ["entity"]).filter(recurs("with_entity"))
        ) as recurring,
    ):
        searched = holders.join(recurring.side, "row", "left_semi")
        terms = _explode_terms(searched, F.col("words"), policy, "row")
        far = (
            term_counts.join(
                terms.groupBy("row", "term").agg(F.count("*").alias("uses")), ["term"]
            )
            .filter(recurs("with_term"))
            .join(recurring.side, "row")
            # At best, a term is in all of the entity's documents.
            .filter(
                _disclosure_score(document_count, with_both="with_entity")
                >= policy.max_disclosure
            )
            .withColumn("hash", F.xxhash64("term"))
            .join(own, ["entity", "row", "hash"], "left")
            .filter(F.col("uses") > F.zeroifnull("count"))
            .join(near, use, "left_anti")
        )
        uses = near.withColumn("is_near", F.lit(True))
        uses = uses.unionByName(
            far.select(*near.columns, F.lit(False).alias("is_near"))
        )
        with_both = F.count_distinct("row")
        wordings = F.count_distinct("wording")
        is_established = F.least(with_both, wordings) >= policy.min_contexts
        counted = uses.groupBy("entity", "term").agg(
            with_both.alias("with_both"),
            is_established.alias("is_established"),
            F.bool_or("is_near").alias("is_near"),
        )
        with MaterializedFrame(
            counted.filter(F.col("is_near") | F.col("is_established"))
        ) as pairs:
            return MaterializedFrame(
                entity_counts.join(term_counts.join(pairs.rows, ["term"]), ["entity"])
                .filter(_disclosure_score(document_count) >= policy.max_disclosure)
                .select("term", "with_entity", "with_both", "is_established")
            )


def find_revealing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Each revealing ``term`` with its greatest ``disclosure``, ``is_established`` and ``replacement``.

    An entity that is in every document carries no information, so nothing reveals it.
    """
    return _assess_disclosure(documents, policy)[0]


def _assess_disclosure(
    documents: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame]:
    """The revealing terms, and rows of ``(row_key, place, term)`` that include all their uses.

    Only the few terms that the texts with entities leave suspect need to be looked for in all texts.
    """
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        row_key(documents).alias("row_key"),
        sanitize_utf8().alias("text"),
    )
    document_count = documents.count()
    disclosure = _disclosure_score(document_count)

    with MaterializedFrame(_find_texts_with_entities(texts, policy)) as holders:
        pairs = _find_candidate_pairs(holders.rows, document_count, policy)
    with pairs, LookupTable(pairs.rows.select("term").distinct()) as suspects:
        everywhere = texts.select(
            "row",
            "row_key",
            F.posexplode(_extract_terms(F.col("text"))).alias("place", "word"),
        )
        forms = everywhere.select(
            "*",
            F.posexplode(_get_term_forms(F.col("word"), policy)).alias("level", "term"),
        )
        found = MaterializedFrame(
            suspects.pick(forms.drop("word").dropna(), ["term"], "left_semi")
        ).rows
        with_term = found.groupBy("term").agg(
            F.count_distinct("row").alias("with_term")
        )
        revealing = MaterializedFrame(
            lookup_join(pairs.rows, with_term, ["term"], row_count=pairs.count)
            .filter(disclosure >= policy.max_disclosure)
            .groupBy("term")
            .agg(
                F.max(disclosure).alias("disclosure"),
                F.bool_or("is_established").alias("is_established"),
            )
        ).rows

    unsafe_classes = revealing.select(
        F.col("term").alias("class"), F.lit(_REDACTION_PLACEHOLDER).alias("instead")
    )
    replaced = (
        revealing.withColumn("class", policy.generalise(F.col("term")))
        .join(unsafe_classes, "class", "left")
        .select(
            *revealing.columns,
            F.coalesce("instead", "class", F.lit(_REDACTION_PLACEHOLDER)).alias(
                "replacement"
            ),
        )
    )
    return replaced, found.filter(F.col("level") == 0)


def _with_spans(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Each ``document`` as a struct, with its ``text`` and ``spans``."""
    revealing, uses = _assess_disclosure(documents, policy)
    edits = F.sort_array(
        F.collect_set(F.struct("place", "replacement", "is_established"))
    )
    replaced = LookupTable(revealing.drop("disclosure")).join(uses, ["term"])
    by_document = LookupTable(replaced.groupBy("row_key").agg(edits.alias("edits")))
    keyed = documents.select(
        F.struct(documents["*"]).alias("document"), row_key(documents).alias("row_key")
    )
    nested = keyed.join(by_document.side, "row_key", "left")

    def masked(detector: Detector, match: Column) -> Column:
        return _build_span(detector.kind, match, F.lit(f"[{detector.kind.upper()}]"))

    def with_terms(entities: Column) -> Column:
        due = F.filter(
            "edits", lambda edit: edit["is_established"] | (F.size(entities) > 0)
        )

        def edited(terms: Column) -> Column:
            return F.transform(
                due,
                lambda edit: _build_span(
                    "term", terms[edit["place"]], edit["replacement"]
                ),
            )

        return F.concat(
            entities,
            coalesce_array(
                F.when(F.size(due) > 0, let(find_all(text, _TERM_PATTERN), edited))
            ),
        )

    text = F.col("text")
    spans = evaluate_once(let(_detect_entities(text, policy, masked), with_terms))
    return nested.withColumn("text", sanitize_utf8("document.text")).select(
        "document", "text", spans.alias("spans")
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text with its spans replaced. Spans that overlap become one, with the replacement of the first."""

    def rewrite(
        between: Callable[[Column, Column], Column], ordered: Column, reached: Column
    ) -> Column:
        def up_to(span: Column, number: Column) -> Column:
            done = F.zeroifnull(F.get(reached, number - 1))
            return F.when(
                span["start"] >= done,
                F.concat(between(done, span["start"]), span["replacement"]),
            )

        return F.concat_ws(
            "",
            F.transform(ordered, up_to),
            between(F.element_at(reached, -1), F.length(text)),
        )

    def rewrite_ordered(ordered: Column) -> Column:
        ends = prefix_scan(ordered["end"], F.greatest)
        return let(
            ends,
            lambda reached: with_slicer(
                text, lambda between: rewrite(between, ordered, reached)
            ),
        )

    keyed = F.transform(
        spans, lambda span: F.struct(span["start"], -span["end"], span.alias("span"))
    )
    return F.when(
        F.size(spans) > 0, let(F.sort_array(keyed)["span"], rewrite_ordered)
    ).otherwise(text)


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """For each row of ``(doc_id, text)``: ``doc_id``, ``spans`` and the ``sanitised`` text.

    A span is ``(kind, start, end, replacement)``, in code points with an exclusive end. The detectors' spans
    come first, in their order, and then those of kind ``term``; each kind is in order of place. A null text is
    empty, and a long one is searched whole. Rows with null or repeated ids each give a row and each count
    in the statistics. Other columns are ignored, and no rows give no rows.
    """
    sanitised = _replace_spans(F.col("text"), F.col("spans"))
    return _with_spans(documents, policy).select(
        "document.doc_id", "spans", sanitised.alias("sanitised")
    )


def sanitise_documents(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """The documents with all their columns, and ``text`` sanitised. A null text stays null."""
    sanitised = F.when(
        F.col("document.text").isNotNull(),
        _replace_spans(F.col("text"), F.col("spans")),
    )
    rewritten = evaluate_once(F.col("document").withField("text", sanitised))
    return (
        _with_spans(documents, policy)
        .select(rewritten.alias("document"))
        .select("document.*")
    )
