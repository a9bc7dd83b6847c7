"""Language identification that combines text, declared page language and source-level priors.

For each language, the posterior is proportional to the product of three terms:

- the likelihood of the text under a trigram model;
- the likelihood of the language declared in the page's markup;
- a prior from the other texts on the same host, hierarchically smoothed towards the domain, the
  top-level domain and the corpus.

Only the trigram model needs labels. The other terms are estimated from the full input, so the model learns
to discount unreliable declarations, such as templates that always declare English.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.evaluation import evaluate_once, let
from feedtide.llm.corpus import LookupTable, row_key, sanitize_utf8, exclude_documents
from feedtide.llm.kernels.trigrams import NUM_BUCKETS, count_trigrams, score_texts
from feedtide.operators.ordered import rank_top
from feedtide.storage.scratch import MaterializedFrame

UNDETERMINED = "und"

# Caps the model at 64 MB, since it is sent to every task.
_MAX_LANGUAGES = 255
# Fraction of a language's trigrams assumed to be noise, such as names and quotations.
_NOISE_WEIGHT = 0.05
# Each byte appears in three trigrams, so scores are scaled down to avoid triple counting.
_TRIGRAM_OVERLAP = 3
# Pseudo-count: the weight, in texts, of a parent group's estimate relative to a child group's own counts.
_SMOOTHING = 10.0
# Prior probability that a declared language is reliable, before observing the corpus.
_PRIOR_WEIGHT = 0.8
_PRIOR_LEVELS = ("suffix", "domain", "host")

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+([^/?#:]*)"
# Matches a name under a top-level domain, or under a country-code second-level domain such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+))$"
)
_HTML_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?+\s*+([a-z]{2,3})(?![a-z])"""
)
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
)


@dataclass(frozen=True, eq=False)
class TextModel:
    """Per-language trigram log odds relative to noise. The first language, ``und``, is the noise baseline."""

    languages: tuple[str, ...]
    weights: np.ndarray


def train_text_model(labelled_df: DataFrame, max_examples: int = 2_000) -> TextModel:
    """Train on ``(text, lang)`` rows, hash-sampling at most ``max_examples`` distinct texts per language.

    Rows with a null text or label are ignored. If no rows remain, the model contains only ``und``. Raises
    ``ValueError`` if there are more than 255 languages.
    """
    examples = labelled_df.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    # Hash sampling keeps or drops all duplicates of a text together, so count each text once.
    distinct_text_count = F.count_distinct(F.xxhash64(sanitize_utf8()))
    text_counts = dict(
        examples.groupBy("lang").agg(distinct_text_count).take(_MAX_LANGUAGES + 1)
    )
    if len(text_counts) > _MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {_MAX_LANGUAGES} languages")
    languages = (UNDETERMINED, *sorted(text_counts))

    # Downsample by hash first so that enforcing the exact limit needs only a small sort.
    strides = F.lit(
        [
            max(text_counts.get(language, 0) // (2 * max_examples), 1)
            for language in languages
        ]
    )
    label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    downsampled = (
        examples.select(label.alias("label"), sanitize_utf8().alias("text"))
        .filter(F.xxhash64("text") % F.get(strides, F.col("label").cast("int")) == 0)
        .distinct()
    )
    sample = rank_top(
        downsampled, [F.hash("text"), "text"], max_examples, ["label"]
    ).select("label", "text")
    partial_counts = sample.mapInArrow(
        count_trigrams, "label long, bucket long, count long"
    )
    bucket_counts = (
        partial_counts.groupBy("label", "bucket").agg(F.sum("count")).toArrow()
    )

    counts = np.zeros((len(languages), NUM_BUCKETS), np.float32)
    labels, buckets, totals = (column.to_numpy() for column in bucket_counts.columns)
    counts[labels, buckets] = totals
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weights = (
        np.log(_NOISE_WEIGHT + (1 - _NOISE_WEIGHT) * NUM_BUCKETS * frequencies)
        / _TRIGRAM_OVERLAP
    )
    weights[0] = 0
    return TextModel(languages, weights)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, comments, scripts, styles and entities from HTML."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the primary language subtag declared on the ``<html>`` element, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    key: Column,
    text: Column,
    source: Column,
    declared: Column | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return each row's ``key``, ``language``, ``confidence``, ``text_language`` (text-only prediction) and ``kept``.

    ``source`` is a URL, host or other source name; rows without one are grouped as a single host. A null
    ``declared`` value is ignored. Text that is null, has no letters or matches no known language is labelled ``und``.
    ``kept`` is true if a language is identified with at least ``min_confidence``. Ties are broken by the model's
    language order. Texts are not truncated, duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    languages = F.lit(list(model.languages))
    declared = F.lit(None).cast("string") if declared is None else declared
    features = df.select(
        key.alias("key"),
        F.rtrim(
            F.regexp_extract(F.lower(F.coalesce(source, F.lit(""))), _HOST_PATTERN, 1),
            F.lit("."),
        ).alias("host"),
        # Map declared languages that are not in the model to ``und``.
        F.when(
            declared.isNotNull(),
            F.greatest(F.array_position(languages, declared) - 1, F.lit(0)),
        ).alias("declared"),
        text.alias("text"),
    ).withColumn("text", sanitize_utf8())
    schema = features.drop("text").schema.add("has_words", "boolean")
    scored_df = MaterializedFrame(
        features.mapInArrow(
            partial(score_texts, model.weights),
            f"{schema.toDDL()}, scores array<double>",
        )
        # Each row contributes its text-only posterior as soft votes towards its host's prior.
        .withColumn(
            "votes",
            _scale_vector(_softmax(F.col("scores")), F.col("has_words").cast("int")),
        )
    ).rows

    log_posterior = _add_vectors(
        F.col("scores"),
        F.transform("prior", lambda probability: F.log(probability)),
        _declaration_log_likelihood(scored_df, len(model.languages)),
    )
    posterior = evaluate_once(_softmax(log_posterior))
    posterior_df = _with_priors(scored_df, len(model.languages)).withColumn(
        "posterior", posterior
    )

    def predict_language(scores_col: str) -> Column:
        top_language = F.element_at(
            languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )
        return F.when(F.col("has_words"), top_language).otherwise(UNDETERMINED)

    return posterior_df.select(
        "key",
        predict_language("posterior").alias("language"),
        F.when(F.col("has_words"), F.array_max("posterior"))
        .otherwise(0.0)
        .alias("confidence"),
        predict_language("scores").alias("text_language"),
    ).withColumn(
        "kept",
        (F.col("language") != UNDETERMINED) & (F.col("confidence") >= min_confidence),
    )


def filter_by_language(
    documents: DataFrame,
    model: TextModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Filter ``(doc_id, text, source)`` rows to those in a ``wanted`` language with at least ``min_confidence``.

    All columns are preserved. Rows with the same id and text are all dropped if any of them is rejected.
    """
    predictions = identify_languages(
        documents,
        model,
        row_key(documents),
        F.col("text"),
        F.col("source"),
        min_confidence=min_confidence,
    )
    is_wanted = F.col("language").isin(
        list(model.languages if wanted is None else wanted)
    )
    rejected = predictions.filter(~(F.col("kept") & is_wanted))
    return exclude_documents(documents, rejected.withColumnRenamed("key", "row_key"))


def _add_vectors(first: Column, *others: Column) -> Column:
    return (
        F.zip_with(first, _add_vectors(*others), lambda left, right: left + right)
        if others
        else first
    )


def _scale_vector(values: Column, factor: Column | float) -> Column:
    return let(
        F.lit(factor), lambda scalar: F.transform(values, lambda value: value * scalar)
    )


def _l1_normalize(values: Column) -> Column:
    return let(
        values,
        lambda vec: _scale_vector(
            vec, 1 / F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x)
        ),
    )


def _softmax(logits: Column) -> Column:
    """Convert unnormalized log probabilities to probabilities."""

    def shifted_exp(vec: Column) -> Column:
        return let(
            F.array_max(vec),
            lambda max_logit: F.transform(vec, lambda value: F.exp(value - max_logit)),
        )

    return _l1_normalize(let(logits, shifted_exp))


def _sum_votes(votes_col: str, num_classes: int) -> Column:
    return F.array(
        *(F.zeroifnull(F.sum(F.col(votes_col)[index])) for index in range(num_classes))
    )


def _with_priors(scored_df: DataFrame, num_classes: int) -> DataFrame:
    """Add a leave-one-out ``prior`` column.

    Each level excludes the votes of the level below, so no text is counted twice or contributes to its own prior.
    """
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    hosts = MaterializedFrame(
        scored_df.groupBy("host")
        .agg(_sum_votes("votes", num_classes).alias("host_votes"))
        .withColumns(
            {
                "domain": domain,
                "suffix": F.regexp_extract("host", r"\.([a-z][^.]*+)$", 1),
            }
        ),
        corpus_votes=_sum_votes("host_votes", num_classes),
    )
    hierarchy_df = hosts.rows
    for level in _PRIOR_LEVELS[:-1]:
        totals = hosts.rows.groupBy(level).agg(
            _sum_votes("host_votes", num_classes).alias(f"{level}_votes")
        )
        hierarchy_df = LookupTable(totals).join(hierarchy_df, [level])

    def smooth(parent_prior: Column, votes: Column | str, excluded_col: str) -> Column:
        other_votes = F.zip_with(
            votes,
            excluded_col,
            lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
        )
        return _l1_normalize(
            _add_vectors(other_votes, _scale_vector(parent_prior, _SMOOTHING))
        )

    prior, votes = F.lit([1 / num_classes] * num_classes), F.lit(
        list(hosts.figures["corpus_votes"])
    )
    for level in _PRIOR_LEVELS:
        prior, votes = smooth(prior, votes, f"{level}_votes"), F.col(f"{level}_votes")
    host_priors = LookupTable(
        hierarchy_df.select("host", "host_votes", prior.alias("wider_prior"))
    )
    return host_priors.join(scored_df, ["host"]).withColumn(
        "prior", smooth(F.col("wider_prior"), votes, "votes")
    )


def _declaration_log_likelihood(scored_df: DataFrame, num_classes: int) -> Column:
    """Return the log likelihood of the row's declared language given each candidate language."""
    counts = _SMOOTHING * (
        _PRIOR_WEIGHT * np.eye(num_classes) + (1 - _PRIOR_WEIGHT) / num_classes
    )
    declared_df = scored_df.filter(F.col("declared").isNotNull())
    for declared, votes in (
        declared_df.groupBy("declared").agg(_sum_votes("votes", num_classes)).collect()
    ):
        counts[declared] += votes
    log_probs = F.from_json(
        F.lit(str(np.log(counts / counts.sum(axis=0)).tolist())), "array<array<double>>"
    )
    return F.coalesce(
        F.get(log_probs, F.col("declared").cast("int")),
        F.array_repeat(F.lit(0.0), num_classes),
    )
