"""A card-payment warehouse on PySpark.

Raw payment, customer, card and category files are loaded, cleaned, modelled as a star schema and
published as reporting marts. Quality checks, incremental loads, streams and models build on the
same cleaning rules. Each package contains plain DataFrame functions and a ``jobs`` module that runs
them on a directory of source tables.
"""
