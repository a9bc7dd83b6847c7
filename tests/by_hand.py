"""Pure Python reference implementations of the library's rules, written for clarity rather than speed."""

from __future__ import annotations

from collections.abc import Iterable

import regex

from tests.building import GAZETTEER


def words(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", (text or "").replace("\ufe0f", " ").lower()
    )


def resolve_country(
    location: str | None, gazetteer: Iterable[tuple] = GAZETTEER
) -> tuple[str, str]:
    """Return a location's country and the basis of the match: named, implied or none."""
    tokens = words(location)
    matches = [
        (start, start + len(words(name)), kind, country, priority)
        for name, kind, country, priority in gazetteer
        for start in range(len(tokens))
        if words(name) and tokens[start : start + len(words(name))] == words(name)
    ]
    spans = {(start, end) for start, end, *_ in matches}
    candidates = [
        (kind != "country", start, priority is None, -(priority or 0), country)
        for start, end, kind, country, priority in matches
        if not any(
            other_start <= start and end <= other_end
            for other_start, other_end in spans - {(start, end)}
        )
    ]
    if not candidates:
        return "Unknown", "none"
    is_implied, *_, country = min(candidates)
    return country, "implied" if is_implied else "named"


def normalize_keyword(keyword: str | None) -> str:
    return (keyword or "").replace("\ufe0f", " ").strip(" ").lower()


def contains_keyword(text: str | None, keyword: str | None) -> bool:
    """Return whether the text contains the keyword as a whole word."""
    pattern = rf"(?<![\p{{L}}\p{{M}}\p{{N}}_]){regex.escape(normalize_keyword(keyword))}(?![\p{{L}}\p{{M}}\p{{N}}_])"
    return bool(
        text
        and normalize_keyword(keyword)
        and regex.search(pattern, text.replace("\ufe0f", " ").lower())
    )


def seconds_of(post: dict) -> int | None:
    """Return a stored post's event time in whole epoch seconds, or None if it is null or out of range."""
    millis = post["created_at"]
    return (
        millis // 1000
        if millis is not None and 0 <= millis < 4_102_444_800_000
        else None
    )


def get_author_id(post: dict) -> int | None:
    return (post["author"] or {}).get("Id")


def get_hashtags(post: dict) -> list[str]:
    return _non_null_values(post["hashtag_entities"], "Text")


def get_mention_ids(post: dict) -> list[int]:
    return _non_null_values(post["user_mention_entities"], "Id")


def _non_null_values(entities: list | None, field: str) -> list:
    return [
        entity[field]
        for entity in entities or []
        if entity and entity[field] is not None
    ]
