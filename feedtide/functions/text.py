"""Tokenization and normalization for place names and keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtide.functions.batches import compatibility_forms

# Unicode classifies the emoji variation selector as a mark, so it would otherwise become part of an adjacent word.
_EMOJI_SELECTOR = "\N{VARIATION SELECTOR-16}"
_PLACE_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_EMOJI_SELECTOR}]]+"
_KEYWORD_CHARACTERS = r"\p{L}\p{M}\p{N}_"


def tokenize_place(text: Column | str) -> Column:
    """Split text into lowercase tokens of letters, marks and numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(_PLACE_WORD_PATTERN), 0)


def normalize_place(text: Column | str) -> Column:
    """Join the tokens from ``tokenize_place`` with single spaces."""
    return F.array_join(tokenize_place(text), " ")


def normalize_search_text(text: Column | str) -> Column:
    """Normalize text for keyword matching: lowercase it and replace emoji selectors with spaces."""
    return F.lower(F.replace(text, F.lit(_EMOJI_SELECTOR), F.lit(" ")))


def normalize_keyword(keyword: Column | str) -> Column:
    """Normalize a keyword for matching and trim surrounding spaces."""
    return F.trim(normalize_search_text(keyword))


def mark_word_boundaries(text: Column | str) -> Column:
    """Mark normalized text with ``B`` wherever a word can begin and ``E`` wherever one can end.

    A keyword occurs with no word character on either side if and only if its marked form is a substring
    of the marked text. The markers are uppercase, so they cannot collide with lowercased text.
    """
    return F.concat(
        F.lit("B"),
        F.regexp_replace(text, f"[^{_KEYWORD_CHARACTERS}]", "E$0B"),
        F.lit("E"),
    )


def split_words_and_separators(text: Column | str) -> Column:
    """Split normalized text into alternating words (possibly empty) and single-character separators."""
    return F.split(F.regexp_replace(text, f"[^{_KEYWORD_CHARACTERS}]", "X$0X"), "X")


def build_keyword_pattern(keyword: Column) -> Column:
    """Build a regex matching a normalized keyword with no adjacent word character; null for an empty keyword.

    The pattern starts with the literal keyword, followed by a lookbehind, so Java can skip ahead in the text.
    """
    escaped_keyword = F.regexp_replace(
        F.nullif(keyword, F.lit("")), r"\p{Punct}", r"\\$0"
    )
    # Java lookbehinds step by code point only if the pattern contains a supplementary character, such as this one.
    word_character = f"[{_KEYWORD_CHARACTERS}\N{MATHEMATICAL BOLD CAPITAL A}]"
    return F.concat(
        escaped_keyword,
        F.lit(f"(?<!{word_character}"),
        escaped_keyword,
        F.lit(f")(?!{word_character})"),
    )


def normalize_spelling(text: Column | str) -> Column:
    """Normalize case, character width and Unicode form."""
    return F.lower(F.arrow_udf(compatibility_forms, "string")(text))


def extract_url_host(url: Column) -> Column:
    """Return the lowercased text between the first ``://`` and the path, query or fragment; empty without ``://``."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))
