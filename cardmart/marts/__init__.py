"""The eleven reporting tables for the finance, customer and merchant teams."""
