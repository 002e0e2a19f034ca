"""marketlens: equity-market analytics as composable Spark DataFrame functions.

The package turns a fundamentals snapshot, its change feed, end-of-day price
deliveries, intraday trade prints and raw index exports into screens, sector
roll-ups, returns, volatility, market regimes, moving-average trend signals
and signal-driven sector rotation.

Layout:
    sources    read and parse input tables (Parquet, CSV, raw text exports)
    sinks      write result tables (partitioned, idempotent overwrite)
    functions  column expressions: exact rounding, dates, labels
    operators  DataFrame -> DataFrame analyses
    plans      named report queries and the nightly refresh job
    streaming  incremental loaders built on Structured Streaming
"""

__version__ = "0.1.0"
