"""Bootstrap confidence intervals for a rule's performance on each ticker.

Daily returns are resampled with the circular block bootstrap of Politis and Romano, "A Circular
Block-Resampling Procedure for Stationary Data" (1992). This preserves the serial correlation that
drawdowns depend on. Each ticker's resamples are generated within a single task, in bounded chunks,
so nothing larger than the daily returns is ever shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.bars import daily_window, daily_series
from barlake.research.performance import MIN_DEVIATION, TRADING_DAYS_PER_YEAR
from barlake.research.signals import SignalRule, with_signals
from barlake.schemas import DOUBLE, LONG, STRING, record

_INTERVALS_SCHEMA = record(
    ticker=STRING,
    n_days=LONG,
    sharpe=DOUBLE,
    sharpe_low=DOUBLE,
    sharpe_high=DOUBLE,
    drawdown_low=DOUBLE,
)

# Number of resampled days processed per chunk, small enough to fit in the CPU cache.
_CHUNK_DAYS = 1 << 16


@dataclass(frozen=True)
class BootstrapConfig:
    """Block bootstrap settings: block length, resample count, seed and probability in each tail."""

    block_days: int = 10
    n_resamples: int = 2_000
    seed: int = 0
    tail: float = 0.05

    def __post_init__(self) -> None:
        if self.block_days < 1 or self.n_resamples < 1 or not 0 < self.tail < 0.5:
            raise ValueError(
                f"expected positive sizes and a tail below one half, got {self}"
            )

    def histories(self, returns: np.ndarray, seed_key: int) -> Iterator[np.ndarray]:
        """Yield matrices with one resample per row, seeded only by ``seed`` and ``seed_key``."""
        rng = np.random.default_rng([self.seed % 2**64, seed_key % 2**64])
        n_days = len(returns)
        wrapped = np.resize(returns, n_days + self.block_days - 1)
        blocks = np.lib.stride_tricks.sliding_window_view(wrapped, self.block_days)
        chunk_size = max(_CHUNK_DAYS // n_days, 1)
        for offset in range(0, self.n_resamples, chunk_size):
            shape = min(chunk_size, self.n_resamples - offset), math.ceil(
                n_days / self.block_days
            )
            yield blocks[rng.integers(n_days, size=shape)].reshape(shape[0], -1)[
                :, :n_days
            ]


def compute_rule_returns(closes: DataFrame, rule: SignalRule) -> DataFrame:
    """Compute daily returns (``earning``) from the lagged signal, excluding the warm-up period."""
    strategy_return = F.lag("signal").over(daily_window()) * F.col("bar_return")
    is_warmed_up = F.row_number().over(daily_window()) > rule.history + 1
    daily_returns = with_signals(daily_series(closes), rule).withColumn(
        "earning", F.when(is_warmed_up, strategy_return)
    )
    return daily_returns.select("ticker", "trade_date", "earning").where(
        F.col("earning").isNotNull()
    )


def compute_bootstrap_intervals(
    returns: DataFrame, config: BootstrapConfig, min_days: int = 60
) -> DataFrame:
    """Compute each ticker's Sharpe ratio, its confidence interval and a lower bound on drawdown.

    Tickers with fewer than ``min_days`` returns are excluded. ``sharpe_low`` and ``sharpe_high``
    are the ``tail`` and ``1 - tail`` quantiles of the resampled Sharpe ratios, and ``drawdown_low``
    is the ``tail`` quantile of the resampled maximum drawdowns. Constant returns have a Sharpe
    ratio of 0. A ticker's results are independent of row order and of the other tickers.
    """
    sorted_returns = F.sort_array(F.collect_list(F.struct("trade_date", "earning")))[
        "earning"
    ]
    returns_by_ticker = (
        returns.groupBy("ticker")
        .agg(sorted_returns.alias("earnings"))
        .where(F.size("earnings") >= max(min_days, 2))
        .withColumn("key", F.xxhash64("ticker"))
    )

    def bootstrap_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (
                    ticker,
                    len(daily_returns),
                    *_bootstrap_ticker(daily_returns, seed_key, config),
                )
                for ticker, daily_returns, seed_key in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(rows, columns=_INTERVALS_SCHEMA.names)

    return returns_by_ticker.mapInPandas(bootstrap_batches, _INTERVALS_SCHEMA)


def _bootstrap_ticker(
    returns: np.ndarray, seed_key: int, config: BootstrapConfig
) -> tuple[float, ...]:
    metrics = [
        (_compute_sharpe_ratios(chunk), _compute_max_drawdowns(chunk))
        for chunk in config.histories(returns, seed_key)
    ]
    sharpes, drawdowns = np.concatenate(metrics, axis=1)
    sharpe_low, sharpe_high = np.quantile(sharpes, [config.tail, 1 - config.tail])
    return (
        _compute_sharpe_ratios(returns[None])[0],
        sharpe_low,
        sharpe_high,
        np.quantile(drawdowns, config.tail),
    )


def _compute_sharpe_ratios(samples: np.ndarray) -> np.ndarray:
    stddevs = samples.std(axis=1, ddof=1)
    stddevs[stddevs < MIN_DEVIATION] = np.inf
    return samples.mean(axis=1) / stddevs * math.sqrt(TRADING_DAYS_PER_YEAR) + 0.0


def _compute_max_drawdowns(samples: np.ndarray) -> np.ndarray:
    """Return the maximum drawdown of each row of returns.

    Returns are compounded in log space to avoid overflow. Equity stays at zero after a 100% loss.
    """
    with np.errstate(divide="ignore"):
        log_equity = np.log1p(np.maximum(samples, -1)).cumsum(axis=1)
    log_peaks = np.maximum.accumulate(np.maximum(log_equity, 0), axis=1)
    return np.expm1((log_equity - log_peaks).min(axis=1))
