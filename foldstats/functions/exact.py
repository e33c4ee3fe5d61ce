"""Sums, means and deviations of doubles without rounding errors.

Adding doubles rounds at every step, so a sum depends on the order in which
tasks and batches deliver the values.  Here every finite value is kept as the
fraction it stands for and only the final result is rounded, once, to the
nearest double (halfway cases to the even one).  Results are therefore the
same for any partitioning, and values can be taken back without trace.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

# What an exact sum can be: a fraction, or nan or an infinity.
Exact = Fraction | float


def exact_sum(values: Iterable[Exact]) -> Exact:
    """Sum of doubles and earlier exact sums; nan or both infinities give nan, one infinity itself."""
    values = list(values)
    odd = [v for v in values if not isinstance(v, Fraction) and not math.isfinite(v)]
    return sum(odd) if odd else sum(map(Fraction, values), Fraction(0))


def from_text(text: str) -> Exact:
    """The exact sum that ``str`` wrote."""
    return float(text) if text in ("nan", "inf", "-inf") else Fraction(text)


def exact_mean(total: Exact, n: int) -> float:
    """The double nearest to ``total / n``."""
    return float(total / n)


def square_root(value: Fraction) -> float:
    """The double nearest to the square root of ``value`` (0 or more).

    The root is taken as an integer of at least 64 bits.  If it is not exact
    its last bit is set, so that the one rounding to 53 bits goes the right way.
    """
    if not value:
        return 0.0
    shift = 66 - (value.numerator.bit_length() - value.denominator.bit_length()) // 2
    scaled = value * Fraction(4) ** shift
    root = math.isqrt(math.floor(scaled))
    if root * root != scaled:
        root |= 1
    return float(root / Fraction(2) ** shift)


@dataclass
class Moments:
    """Count, sum and sum of squares of doubles; merges, and takes values back."""

    n: int = 0
    total: Fraction = Fraction(0)
    squares: Fraction = Fraction(0)
    nans: int = 0
    highs: int = 0
    lows: int = 0

    def add(self, value: float, times: int = 1) -> None:
        """Count ``value`` in; ``times=-1`` takes it back."""
        self.n += times
        if math.isnan(value):
            self.nans += times
        elif math.isinf(value):
            self.highs += times * (value > 0)
            self.lows += times * (value < 0)
        else:
            exact = Fraction(value)
            self.total += times * exact
            self.squares += times * exact * exact

    def merge(self, other: Moments) -> None:
        self.n += other.n
        self.total += other.total
        self.squares += other.squares
        self.nans += other.nans
        self.highs += other.highs
        self.lows += other.lows

    def mean(self) -> float:
        """0 without values."""
        if self.nans or (self.highs and self.lows):
            return math.nan
        if self.highs or self.lows:
            return math.inf if self.highs else -math.inf
        return exact_mean(self.total, self.n) if self.n else 0.0

    def deviation(self) -> float:
        """Sample standard deviation; 0 for fewer than two values, nan if one is not finite."""
        if self.n < 2:
            return 0.0
        if self.nans or self.highs or self.lows:
            return math.nan
        return square_root((self.squares - self.total**2 / self.n) / (self.n - 1))
