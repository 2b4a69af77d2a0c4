"""Models fitted to price history: regimes, price patterns, factors and direction."""
