"""Structured Streaming jobs.

These jobs use no watermarks: statement lines and responses can arrive arbitrarily late and must still be
processed. Each run processes the available data, commits it to a `Ledger` and stops, so a scheduler sets the cadence.
"""
