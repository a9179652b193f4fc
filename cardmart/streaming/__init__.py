"""Structured Streaming queries that maintain tables from payment streams.

Each function takes a streaming DataFrame and a target table, and returns the started query. With a
trigger interval (such as ``"1 minute"``) the query runs continuously; without one, it processes the
available data and stops. Checkpoints are stored with the table, so a restarted query resumes.

Except in the daily close, late data is never dropped, which rules out watermarks: results do not
depend on batch boundaries, arrival order or restarts. The trade-off is unbounded state. It is kept
on disk and sorted so that each micro-batch reads only the key ranges it needs.
"""
