"""Column expressions shared by the operators that run without Python on the executors."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_BLOCK_SIZE = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[object]) -> Column:
    """Build a string array from one literal rather than one per element.

    Values must not contain spaces.
    """
    return split(lit(" ".join(map(str, values))), " ")


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the ``start``, ``end`` and capture group ``value`` of each match of ``pattern``.

    Offsets are in code points. They are derived from the lengths of the matches and the gaps
    between them, so the cost is linear rather than quadratic in the text length.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(bind(lengths, _running_totals), matches, _make_span)

    def attach_spans(values: Column) -> Column:
        if not group:
            return compute_spans(values)
        spans = bind(regexp_extract_all(text, lit(pattern), 0), compute_spans)
        return zip_with(
            spans, values, lambda span, value: span.withField("value", value)
        )

    empty_spans = array().cast("array<struct<start: int, end: int, value: string>>")
    group_values = regexp_extract_all(text, lit(pattern), group)
    return bind(
        group_values,
        lambda values: when(size(values) > 0, attach_spans(values)).otherwise(
            empty_spans
        ),
    )


def _make_span(end: Column, value: Column) -> Column:
    return struct(
        (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _running_totals(numbers: Column) -> Column:
    """Compute cumulative sums in blocks, because appending to an array copies it."""

    def append_total(acc: Column, x: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + x)

    def append_block(acc: Column, start: Column) -> Column:
        block = aggregate(
            F.slice(numbers, start, _BLOCK_SIZE), F.slice(acc, -1, 1), append_total
        )
        return concat(acc, F.slice(block, 2, _BLOCK_SIZE))

    block_starts = sequence(lit(1), size(numbers), lit(_BLOCK_SIZE))
    return F.slice(
        aggregate(block_starts, array(lit(0)), append_block), 2, size(numbers)
    )
