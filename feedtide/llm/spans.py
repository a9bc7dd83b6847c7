"""Column expressions for text spans. Offsets are zero-based, measured in code points, and end-exclusive.

None of these rescans the text for each span, so they scale to long texts with many spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtide.functions.evaluation import let

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an array of non-negative integers (a cumulative sum by default).

    Appending to an array copies it, so the values are processed in blocks of about ``sqrt(n)`` elements.
    """

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), x))

        return F.aggregate(items, F.array(initial), accumulate)

    def split_into_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), F.size(items), block_size),
            lambda start: F.slice(items, start + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        block_prefixes = scan(block_totals, F.lit(0))
        return F.zip_with(
            blocks,
            F.slice(block_prefixes, 1, F.size(blocks)),
            lambda block, prefix: F.slice(scan(block, prefix), 2, F.size(block)),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)`` structs, or null if there are none.

    The pattern must not match the empty string.
    """

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.when(F.size(values) > 0, F.zip_with(values, ends, build_match))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(substring)``, where ``substring(start, end)`` slices the text in ``O(end - start)`` time."""

    def make_slicer(utf32_bytes: Column) -> Callable[[Column, Column], Column]:
        def substring(start: Column, end: Column) -> Column:
            # The decoder strips a leading U+FEFF as a byte order mark, so prepend one to keep the slice intact.
            with_bom = F.concat(
                F.lit(_BYTE_ORDER_MARK),
                utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        return substring

    return let(
        F.encode(text, "UTF-32"), lambda utf32_bytes: body(make_slicer(utf32_bytes))
    )


def coalesce_array(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())
