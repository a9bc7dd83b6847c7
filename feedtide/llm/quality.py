"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

The expression needs no shuffle and no Python, so it also serves as a filter on a stream. The default
thresholds follow those of Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.evaluation import let
from feedtide.llm.corpus import sanitize_utf8


@dataclass(frozen=True)
class QualityRule:
    """A measure and the range, ends included, in which it must lie."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


DEFAULT_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("letterless_word_share", most=0.2),
    QualityRule("capital_share", most=0.4),
    QualityRule("stop_word_share", least=0.02),
    QualityRule("repeat_word_share", most=0.5),
    QualityRule("dup_line_share", most=0.3),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the be to of and a in that have it for is was on with as
    le la les de des du un une et en est que qui dans pour pas
    der die das und den von zu mit sich ist nicht ein eine für auf im
    el los las del y se por con no una su para es al lo
    """.split())

# To the JVM, white space is the space and the characters from tab to carriage return.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_ALPHA_WORD_PATTERN = r"\s[^\s\p{L}]++(?!\p{L})"
_BULLET_PATTERN = r"^\s*+[-*•‣◦▪]\s"
_ELLIPSIS_PATTERN = r"(?:\.\.\.|…)\s*+$"
_REPETITION_NGRAM_SIZE = 3


def _find_adjacent_duplicates(ordered: Column, key) -> Column:
    """The elements of a sorted array that have the same key as a neighbour."""
    return let(
        ordered,
        lambda items: F.filter(
            items,
            lambda item, at: (key(item) == key(F.get(items, at - 1)))
            | (key(item) == key(F.get(items, at + 1))),
        ),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """The number of words that lie in a three-word window which occurs twice or more.

    Sorting brings equal windows together. A first sort, of integers that hold a window's hash and
    place, leaves the few that may repeat. Only those are sorted again, by their words.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(_REPETITION_NGRAM_SIZE)]

    def spelled(hashed: Column) -> Column:
        start = hashed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPETITION_NGRAM_SIZE)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start),
    )
    suspects = _find_adjacent_duplicates(
        F.sort_array(hashed), lambda item: F.shiftright(item, 32)
    )
    repeats = _find_adjacent_duplicates(
        F.sort_array(F.transform(suspects, spelled)), lambda item: item["words"]
    )
    covered = F.transform(
        repeats["start"],
        lambda start: F.array(
            *(start + step for step in range(_REPETITION_NGRAM_SIZE))
        ),
    )
    return F.when(
        F.size(words) > _REPETITION_NGRAM_SIZE,
        F.size(F.array_distinct(F.flatten(covered))),
    ).otherwise(0)


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
            "n_letterless_words": F.regexp_count(
                F.concat(F.lit(" "), text), F.lit(_NON_ALPHA_WORD_PATTERN)
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_PATTERN))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: count(words, lines))
    )


# Each ratio's dividend and divisor.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
METRICS = frozenset(_RATIOS).union(*_RATIOS.values())


def _compute_metric(counts: Column, name: str) -> Column:
    if name not in METRICS:
        raise ValueError(
            f"there is no measure {name!r}; there are {', '.join(sorted(METRICS))}"
        )
    if name not in _RATIOS:
        return counts[name]
    return F.zeroifnull(F.try_divide(*(counts[part] for part in _RATIOS[name])))


def compile_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of a text's counts, ``failed_rules``, the measures that are out of range, and ``kept``."""

    def judge(counts: Column) -> Column:
        failures = (
            F.when(
                ~_compute_metric(counts, rule.measure).between(rule.least, rule.most),
                rule.measure,
            )
            for rule in rules
        )
        failed = F.array_compact(F.array(*failures).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return let(let(text, lambda bound: _compute_text_counts(bound, stop_words)), judge)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """For each row of ``(doc_id, text)``, its ``doc_id`` and the fields of ``compile_rules``.

    Words lie between ASCII white space, and only lines with a word count. A null text is empty: all its
    counts and ratios are 0. A text of ``n`` words takes time ``n log n``, however repetitive. Rows with null
    or repeated ids are judged each on its own, other columns are ignored, and no rows give no rows.
    """
    return documents.select(
        "doc_id", F.inline(F.array(compile_rules(sanitize_utf8(), rules, stop_words)))
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The documents, with all their columns, that break no rule."""
    return documents.filter(compile_rules(sanitize_utf8(), rules, stop_words)["kept"])
