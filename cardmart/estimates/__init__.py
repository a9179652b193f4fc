"""Approximate analytics with known error bounds, using bounded-size sketches and samples."""
