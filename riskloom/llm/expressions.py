"""Column expressions for text spans that scale near-linearly with text length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the running sum or maximum of non-negative integers by stride doubling."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        max_exponent = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), items, scan_step)

    return let(values.cast("array<int>"), scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each leftmost non-overlapping regex match.

    Offsets are zero-based code point positions, and the end is exclusive. The pattern must not
    match the empty string.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, hit: length(gap) + length(hit))
        )
        return zip_with(
            values,
            when(size(values) > 0, ends).otherwise(array()),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def with_text_slicer(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` extracts a span of ``text``.

    ``substring`` scans UTF-8 from the beginning on every call. With fixed-width UTF-32, the cost
    of a slice depends only on its own length.
    """

    def make_slicer(utf32_bytes: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            span_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(UTF32_BOM), span_bytes), "UTF-32")

        return slice_text

    return let(
        encode(text, "UTF-32"), lambda utf32_bytes: body(make_slicer(utf32_bytes))
    )
