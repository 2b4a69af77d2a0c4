"""Transformations of bars, trades, listings and filings, and the building blocks they share."""
