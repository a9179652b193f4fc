"""Analytical reports that extend the marts. ``facts`` arguments are fact rows with natural keys."""
