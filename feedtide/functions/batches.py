"""Helpers that process Arrow batches in Python workers.

This module has no other imports from the package and is pickled by value, so executors
need pyarrow and pyahocorasick but do not need feedtide installed.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from operator import itemgetter

import pyarrow as pa
from ahocorasick import Automaton
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_SCALARS = {
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
    type(None): "null",
}

Place = tuple[str, bool]


def find_best_places(
    texts: pa.Array, places: Mapping[str, Place], max_lengths: Mapping[str, int]
) -> pa.Array:
    """Return the best ``(country, named)`` match for each normalized text, or null if no place matches.

    ``places`` is keyed by normalized name. ``max_lengths`` maps a word to the word count of the
    longest place name that starts with it. Each distinct text in the batch is searched once.
    """
    encoded = texts.dictionary_encode()
    matches = [
        _find_best_place(text.split(" "), places, max_lengths)
        for text in encoded.dictionary.to_pylist()
    ]
    place_type = pa.struct([("country", pa.string()), ("named", pa.bool_())])
    return pa.array(matches, place_type).take(encoded.indices)


def _find_best_place(
    words: list[str], places: Mapping[str, Place], max_lengths: Mapping[str, int]
) -> Place | None:
    fallback_match = None
    last_match_end = 0
    for start, word in enumerate(words):
        if word not in max_lengths:
            continue
        # Skip candidates ending at or before last_match_end, as they are contained in a longer match.
        for end in range(
            min(start + max_lengths[word], len(words)), max(start, last_match_end), -1
        ):
            place = places.get(" ".join(words[start:end]))
            if place is not None:
                if place[1]:
                    return place
                fallback_match = fallback_match or place
                last_match_end = end
                break
    return fallback_match


def match_topics(
    texts: pa.Array,
    automaton: Automaton,
    topics_by_keyword: Mapping[str, Iterable[str]],
) -> pa.Array:
    """Return each text's matched keywords, grouped by topic as a list of ``(topic, keywords)`` structs.

    The automaton (Aho and Corasick, 1975) scans each text once, regardless of the number of
    keywords. Each distinct keyword set in the batch is grouped by topic only once.
    """
    index_by_set: dict[frozenset[str], int] = {}
    match_sets = (
        frozenset(map(itemgetter(1), automaton.iter(text)))
        for text in texts.fill_null("").to_pylist()
    )
    indices = [
        index_by_set.setdefault(matches, len(index_by_set)) for matches in match_sets
    ]
    routes = []
    for matches in index_by_set:
        keywords_by_topic = defaultdict(list)
        for keyword in sorted(matches):
            for topic in topics_by_keyword[keyword]:
                keywords_by_topic[topic].append(keyword)
        routes.append(list(keywords_by_topic.items()))
    route_type = pa.struct(
        [("topic", pa.string()), ("keywords", pa.list_(pa.string()))]
    )
    return pa.array(routes, pa.list_(route_type)).take(pa.array(indices, pa.int32()))


def compatibility_forms(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFKC normalization to each text."""
    return pa.array(
        [text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()],
        pa.string(),
    )


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of ``(payload, received_micros)`` into one row per field path and JSON type.

    Payloads have few distinct shapes, so they are grouped by shape and each shape is traversed only once.
    """
    for batch in batches:
        timestamps_by_shape = defaultdict(list)
        for payload, received_micros in zip(*batch.to_pydict().values()):
            shape = _infer_payload_shape(payload)
            if shape is not None:
                timestamps_by_shape[shape].append(received_micros)

        field_stats = {}
        for shape, timestamps in timestamps_by_shape.items():
            min_timestamp = min(timestamps)
            for field, parent in _flatten_fields(shape).items():
                _, record_count, first_seen = field_stats.get(
                    field, (parent, 0, min_timestamp)
                )
                field_stats[field] = (
                    parent,
                    record_count + len(timestamps),
                    min(first_seen, min_timestamp),
                )
        if field_stats:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "path": _sanitize_surrogates(path),
                        "json_type": json_type,
                        "parent": _sanitize_surrogates(parent),
                        "records": record_count,
                        "received_micros": first_seen,
                    }
                    for (path, json_type), (
                        parent,
                        record_count,
                        first_seen,
                    ) in field_stats.items()
                ]
            )


def _infer_payload_shape(payload: bytes) -> tuple | None:
    """Infer the payload's shape, or return None if it is not a single valid JSON object."""
    stripped = payload.strip()
    if not (stripped.startswith(b"{") and stripped.endswith(b"}")):
        return None
    try:
        # Only the type matters, and parse_int=len returns an int without hitting Python's digit limit.
        return json.loads(
            payload.decode(),
            object_hook=_infer_object_shape,
            parse_int=len,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    except RecursionError as error:
        raise RuntimeError(
            f"a payload is nested too deeply to tell its fields: {payload[:60]!r}"
        ) from error


def _infer_object_shape(members: dict) -> tuple:
    """Return an object's shape as ``(keys, value shapes)``. The JSON decoder calls this hook bottom-up.

    A scalar's shape is its Python type.
    """
    shapes = [
        (
            value
            if (kind := type(value)) is tuple
            else _infer_array_shape(value) if kind is list else kind
        )
        for value in members.values()
    ]
    return tuple(members), tuple(shapes)


def _infer_array_shape(elements: list) -> frozenset:
    """Return the set of element shapes. Nested arrays at the same depth share a field path, so they are merged."""
    levels = [elements]
    while nested_arrays := [element for element in levels[-1] if type(element) is list]:
        levels.append(list(chain.from_iterable(nested_arrays)))
    shape = None
    for level in reversed(levels):
        shape = frozenset(
            item if (kind := type(item)) is tuple else shape if kind is list else kind
            for item in level
        )
    return shape


def _flatten_fields(root: tuple) -> dict[tuple[str, str], str]:
    """Flatten an object's shape into a mapping from ``(path, JSON type)`` to parent path."""
    fields = {}
    stack = [(key, shape, "") for key, shape in zip(*root)]
    while stack:
        path, shape, parent = stack.pop()
        if isinstance(shape, tuple):
            fields[path, "object"] = parent
            stack += [(f"{path}.{key}", child, path) for key, child in zip(*shape)]
        elif isinstance(shape, frozenset):
            fields[path, "array"] = parent
            stack += [(f"{path}[]", child, path) for child in shape]
        else:
            fields[path, _JSON_SCALARS[shape]] = parent
    return fields


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text.encode("utf-8", "replace").decode("utf-8")
