"""Column expressions for working with regex matches within a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it in `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Return the cumulative sums of an int array, computed in blocks to avoid quadratic cost on long arrays."""

    def sum_block(arr: Column, block_index: Column, length: Column | int) -> Column:
        return total(F.slice(arr, block_index * _BLOCK_SIZE + 1, length))

    def sum_with_offsets(arr: Column, offsets: Column) -> Column:
        def sum_prefix(_: Column, index: Column) -> Column:
            block_index = (index / _BLOCK_SIZE).cast("int")
            return (
                offsets[block_index]
                + sum_block(arr, block_index, index % _BLOCK_SIZE + 1)
            ).cast("int")

        return transform(arr, sum_prefix)

    def compute_prefix_sums(arr: Column) -> Column:
        block_indices = sequence(lit(0), (size(arr) / _BLOCK_SIZE).cast("int"))
        block_sums = transform(block_indices, lambda i: sum_block(arr, i, _BLOCK_SIZE))
        offsets = let(
            block_sums,
            lambda sums: transform(sums, lambda _, i: total(F.slice(sums, 1, i))),
        )
        return let(offsets, lambda bound: sum_with_offsets(arr, bound))

    return let(values, compute_prefix_sums)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as (token, start, end), with code point offsets and exclusive end.

    The token is the capture `group`, which must be at the end of the pattern. Matches must not be empty.
    """

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(split(text, pattern, -1), 1, size(full_matches))
        ends = running_sums(
            zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        tokens = (
            regexp_extract_all(text, lit(pattern), group) if group else full_matches
        )
        return when(size(full_matches) > 0, zip_with(tokens, ends, _span)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range covered by the (start, end) spans with `replacement`. Spans may overlap."""

    def join_gaps(parts: Column) -> Column:
        def extract_gap(end: Column, index: Column) -> Column:
            length = parts["starts"][index] - end
            is_gap = (length > 0) | (index == 0) | (index == size(parts["ends"]) - 1)
            return when(is_gap, _block_substring(parts["blocks"], end, length))

        return array_join(transform(parts["ends"], extract_gap), replacement)

    def apply_replacement(bound_spans: Column) -> Column:
        # With starts and ends sorted independently, gaps occur exactly where an end is less than the next start.
        parts = struct(
            regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0).alias(
                "blocks"
            ),
            array_prepend(sort_array(bound_spans["end"]), 0).alias("ends"),
            array_append(sort_array(bound_spans["start"]), F.length(text)).alias(
                "starts"
            ),
        )
        return when(size(bound_spans) > 0, let(parts, join_gaps)).otherwise(text)

    return let(spans, apply_replacement)


def _block_substring(blocks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from a text split into blocks, to avoid scanning from the start of the text on each call."""
    offset = start % _BLOCK_SIZE
    spanned = F.slice(
        blocks,
        (start / _BLOCK_SIZE).cast("int") + 1,
        ((offset + length) / _BLOCK_SIZE).cast("int") + 1,
    )
    return substring(array_join(spanned, ""), offset + 1, length)


def _span(token: Column, end: Column) -> Column:
    return struct(
        token.alias("token"), (end - F.length(token)).alias("start"), end.alias("end")
    )
