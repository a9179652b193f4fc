"""Transformations from raw string columns to typed, standardised and deduplicated tables."""
