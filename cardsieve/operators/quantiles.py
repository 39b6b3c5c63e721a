"""Exact order statistics without sorting or collecting the values in a single task.

Spark's exact `percentile` holds every distinct value of a group in one buffer. Here each pass builds a
histogram of `BINS` equal-width bins over a range and keeps only the bin containing the target rank. A pass
shuffles and collects only bin summaries, and narrows the search about 1000x: about five cover 10^12 values.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, inline, lit, struct, when

BINS = 1024


@dataclass(frozen=True)
class _ValueRange:
    """The range [`low`, `high`] of one series, with `size` values inside it and `below` values less than `low`."""

    series: Hashable
    low: float
    high: float
    below: int
    size: int

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.size

    def bin_of(self, value: Column) -> Column:
        """Return the equal-width bin, or the value itself once few remain. Halving first avoids overflow."""
        half_width = self.high / 2 - self.low / 2
        if self.size <= BINS or half_width == 0:
            return value
        return floor((value / 2 - self.low / 2) / half_width * BINS)


class OrderStatistics:
    """Order statistics and quantiles for a few numeric series of one DataFrame, computed in shared passes.

    A series is a column that is null for excluded rows. All series must be finite and have the same type,
    and the DataFrame should be cheap to scan.
    """

    def __init__(self, df: DataFrame, series: Mapping[Hashable, Column]):
        self._frame = df
        self._series = dict(series)
        stats = df.agg(
            *[struct(F.min(v), F.max(v), count(v)) for v in series.values()]
        ).collect()[0]
        self._whole = {
            key: _ValueRange(key, low, high, 0, size)
            for key, (low, high, size) in zip(series, stats)
        }

    def size(self, series: Hashable) -> int:
        return self._whole[series].size

    def at(
        self, ranks: Mapping[Hashable, Iterable[int]]
    ) -> dict[Hashable, dict[int, float]]:
        """Return each series' values at the given 0-based ranks of its ascending sort order."""
        spans = {
            (key, rank): self._whole[key]
            for key, target_ranks in ranks.items()
            for rank in target_ranks
        }
        for (key, rank), span in spans.items():
            if not span.holds(rank):
                raise IndexError(
                    f"series {key!r} has {span.size} values and so no rank {rank}"
                )
        while unresolved_spans := list(
            dict.fromkeys(span for span in spans.values() if span.low != span.high)
        ):
            subspans = self._subdivide(unresolved_spans)
            for (key, rank), span in spans.items():
                if span in subspans:
                    spans[key, rank] = next(
                        subspan for subspan in subspans[span] if subspan.holds(rank)
                    )
        results = {key: {} for key in ranks}
        for (key, rank), span in spans.items():
            results[key][rank] = span.low
        return results

    def quantiles(self, levels: Sequence[float]) -> dict[Hashable, list[float]]:
        """Return linearly interpolated quantiles for each non-empty series."""
        positions = {
            key: [to_exact_fraction(level) * (span.size - 1) for level in levels]
            for key, span in self._whole.items()
            if span.size
        }
        values = self.at(
            {
                key: [*map(math.floor, ranks), *map(math.ceil, ranks)]
                for key, ranks in positions.items()
            }
        )
        return {
            key: [_interpolate(values[key], rank) for rank in ranks]
            for key, ranks in positions.items()
        }

    def _subdivide(
        self, spans: Sequence[_ValueRange]
    ) -> dict[_ValueRange, list[_ValueRange]]:
        """Split each span into its non-empty bins, in ascending order, with a single scan."""
        range_filters, entries = [], []
        for span_id, span in enumerate(spans):
            value = self._series[span.series]
            entry = struct(
                lit(span_id).alias("span"),
                span.bin_of(value).alias("bin"),
                value.alias("value"),
            )
            range_filters.append(value.between(span.low, span.high))
            entries.append(when(range_filters[-1], entry))
        bins = (
            self._frame.where(reduce(or_, range_filters))
            .select(inline(array(*entries)))
            .where(col("span").isNotNull())
            .groupBy("span", "bin")
            .agg(F.min("value"), F.max("value"), count("*"))
        )
        subspans = defaultdict(list)
        rank_offsets = [span.below for span in spans]
        for span_id, _, low, high, size in sorted(bins.collect()):
            subspans[spans[span_id]].append(
                _ValueRange(
                    spans[span_id].series, low, high, rank_offsets[span_id], size
                )
            )
            rank_offsets[span_id] += size
        return dict(subspans)


def to_exact_fraction(share: float) -> Fraction:
    """Convert a float via its decimal representation, so 0.2 becomes exactly 1/5, not the nearest double."""
    return Fraction(str(share))


def _interpolate(values: Mapping[int, float], position: Fraction) -> float:
    low = values[math.floor(position)]
    high = values[math.ceil(position)]
    return float(Fraction(low) + (position % 1) * (Fraction(high) - Fraction(low)))
