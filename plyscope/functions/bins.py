"""Histogram binning, computed arithmetically so that the cost is independent of the number of bins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and both infinities, and null for null input."""
    return F.abs(value) < math.inf


@dataclass(frozen=True)
class StepBins:
    """Right-closed bins with edges at ``first, first + step, ..., last``, plus an unbounded bin at each end."""

    first: int
    last: int
    step: int

    def breakpoint(self, value: Column) -> Column:
        """Return the upper edge of the value's bin, or +infinity for the last bin."""
        inner_edge = self.first + F.ceil((value - self.first) / self.step) * self.step
        return (
            F.when(value <= self.first, float(self.first))
            .when(value > self.last, math.inf)
            .otherwise(inner_edge)
        )

    def category(self, upper_edge: Column) -> Column:
        """Return the label of the bin with this upper edge, such as ``(800, 1000]``."""
        upper_int = upper_edge.try_cast("bigint")
        return (
            F.when(upper_edge == self.first, f"(-inf, {self.first}]")
            .when(
                upper_edge <= self.last,
                F.format_string("(%d, %d]", upper_int - self.step, upper_int),
            )
            .when(upper_edge > self.last, f"({self.last}, inf]")
        )


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` left-closed bins of equal width. The last bin also includes ``high``, as in NumPy."""

    count: int
    low: float = 0.0
    high: float = 1.0

    def index(self, value: Column) -> Column:
        """Return the zero-based bin index, or null if the value is null, non-finite or out of range.

        Clock ratios often lie within floating-point error of an edge, where division can be off by one bin.
        The quotient is therefore only an estimate, which is corrected by comparing the value with the bin edges.
        """
        estimate = F.floor((value - self.low) / self._width)
        corrected = (
            estimate
            - (value < self._edge(estimate)).cast("int")
            + (value >= self._edge(estimate + 1)).cast("int")
        )
        return F.when(
            value.between(self.low, self.high),
            F.least(corrected, F.lit(self.count - 1)).cast("int"),
        )

    def center(self, index: Column) -> Column:
        """Return the midpoint of a bin."""
        upper_edge = F.when(index == self.count - 1, self.high).otherwise(
            self._edge(index + 1)
        )
        return (self._edge(index) + upper_edge) / 2

    @property
    def _width(self) -> float:
        return (self.high - self.low) / self.count

    def _edge(self, index: Column) -> Column:
        return index * self._width + self.low


RATING_BINS = StepBins(first=800, last=2600, step=200)
RATING_GAP_BINS = StepBins(first=-2000, last=2200, step=200)
