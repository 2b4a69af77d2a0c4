"""Trading signals (1 = long, 0 = flat, -1 = short) computed from the current and preceding bars."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlake.operators.bars import lagged_return
from barlake.operators.series import Series

# Averages within this relative tolerance are equal, so floating-point noise triggers no signal.
_CROSSOVER_TOLERANCE = 1e-9


class SignalRule(ABC):
    """Base class for signal rules, usable in any backtest on hourly or daily closes."""

    @property
    @abstractmethod
    def history(self) -> int:
        """Number of preceding rows that the indicators require."""

    @abstractmethod
    def indicators(self, window: WindowSpec) -> dict[str, Column]:
        """Return the indicator columns by name, over a per-ticker window ordered by time.

        Rules in the same backtest share indicators by name, so each name must include the
        indicator's parameters.
        """

    @abstractmethod
    def signal(self) -> Column:
        """Return the signal expression. Requires the indicator columns."""


@dataclass(frozen=True)
class Hold(SignalRule):
    """Buy and hold: always long."""

    @property
    def history(self) -> int:
        return 0

    def indicators(self, window: WindowSpec) -> dict[str, Column]:
        return {}

    def signal(self) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Momentum(SignalRule):
    """Sign of the return over the last ``lookback`` rows; flat during the warm-up period."""

    lookback: int = 20

    def __post_init__(self) -> None:
        if self.lookback < 1:
            raise ValueError(f"lookback must be positive, got {self.lookback}")

    @property
    def history(self) -> int:
        return self.lookback

    def indicators(self, window: WindowSpec) -> dict[str, Column]:
        return {f"momentum_{self.lookback}": lagged_return(window, self.lookback)}

    def momentum(self) -> Column:
        return F.col(f"momentum_{self.lookback}")

    def signal(self) -> Column:
        return _sign_with_tolerance(self.momentum(), F.lit(0))


@dataclass(frozen=True)
class MovingAverageCrossover(SignalRule):
    """Long while the ``fast`` moving average is above the ``slow`` one, short while it is below."""

    fast: int = 10
    slow: int = 50

    def __post_init__(self) -> None:
        validate_window_lengths(self.fast, self.slow)

    @property
    def history(self) -> int:
        return self.slow - 1

    def indicators(self, window: WindowSpec) -> dict[str, Column]:
        return {f"mean_{n}": _moving_average(window, n) for n in (self.fast, self.slow)}

    def means(self) -> tuple[Column, Column]:
        return F.col(f"mean_{self.fast}"), F.col(f"mean_{self.slow}")

    def signal(self) -> Column:
        return crossover_signal(*self.means())


@dataclass(frozen=True)
class Breakout(SignalRule):
    """Long when the close exceeds the highest ``high`` of the previous ``lookback`` bars."""

    lookback: int = 20

    @property
    def history(self) -> int:
        return self.lookback

    def indicators(self, window: WindowSpec) -> dict[str, Column]:
        has_full_window = F.row_number().over(window) > self.lookback
        rolling_high = F.max("high").over(window.rowsBetween(-self.lookback, -1))
        return {f"high_{self.lookback}": F.when(has_full_window, rolling_high)}

    def signal(self) -> Column:
        return F.when(F.col("close") > F.col(f"high_{self.lookback}"), 1).otherwise(0)


def with_signals(closes: Series, rule: SignalRule) -> DataFrame:
    """Add ``bar_return``, the rule's indicator columns and ``signal`` to each row."""
    with_indicators = closes.rolling(
        lambda window: {"bar_return": lagged_return(window), **rule.indicators(window)},
        before=max(rule.history, 1),
    )
    return with_indicators.frame.withColumn("signal", rule.signal())


def crossover_signal(fast: Column, slow: Column) -> Column:
    """Return the sign of ``fast - slow``, or 0 if it is within tolerance or either is null."""
    return _sign_with_tolerance(fast - slow, _CROSSOVER_TOLERANCE * slow)


def validate_window_lengths(fast: int, slow: int) -> None:
    if not 0 < fast < slow:
        raise ValueError(f"expected 0 < fast < slow, got {fast} and {slow}")


def _sign_with_tolerance(value: Column, tolerance: Column) -> Column:
    return F.when(value > tolerance, 1).when(value < -tolerance, -1).otherwise(0)


def _moving_average(window: WindowSpec, n: int) -> Column:
    has_full_window = F.row_number().over(window) >= n
    return F.when(
        has_full_window, F.sum("close").over(window.rowsBetween(1 - n, 0)) / n
    )
