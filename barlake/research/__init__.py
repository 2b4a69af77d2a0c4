"""Signals, backtests, price patterns and cross-sectional statistics."""
