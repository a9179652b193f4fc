"""Idempotent incremental updates to warehouse tables, without a full rebuild."""
