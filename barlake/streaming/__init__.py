"""Structured Streaming jobs for the trade and bar feeds.

Each job takes a streaming DataFrame and returns an unstarted writer, so the caller chooses both
the source and the trigger.
"""
