"""Structured Streaming jobs that incrementally update warehouse tables.

Each function starts one stream and returns its query. Late data is never dropped, so the only watermark
is derived from the clock and is used to fire timers.
"""
