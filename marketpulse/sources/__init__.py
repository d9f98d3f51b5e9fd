"""Scans of landed feed files and of the stored tables, and their sinks."""

from marketpulse.sources.landing import (
    clean_prices,
    keep_configured,
    landed_bars,
    normalize_bars,
    read_audit_log,
    read_landed,
    read_price_bars,
    read_sentiment_pages,
    read_watchlist,
    union_feeds,
)
from marketpulse.sources.sentiment import SentimentFeedError, parse_sentiment_feed
from marketpulse.sources.tables import append_audit_log, read_table, write_tables

__all__ = [
    "SentimentFeedError",
    "append_audit_log",
    "clean_prices",
    "keep_configured",
    "landed_bars",
    "normalize_bars",
    "parse_sentiment_feed",
    "read_audit_log",
    "read_landed",
    "read_price_bars",
    "read_sentiment_pages",
    "read_table",
    "read_watchlist",
    "union_feeds",
    "write_tables",
]
