"""Named report queries over the input tables, and the jobs that write tables.

Every query is a function ``(spark, base_dir) -> DataFrame`` that reads the
input tables from ``base_dir`` and returns its report with fixed column names
and types: counts as bigint, rounded figures as double, money and prices as
the input decimals, periods as dates.
"""
