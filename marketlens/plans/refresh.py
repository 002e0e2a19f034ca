"""Nightly end-to-end refresh.

1. Ingest every feed into current tables under ``<out>/current``, laid out
   like the input tables so any report can read them: the current price
   table (partitioned by year) with its quarantine, the company snapshot
   with the change feed applied (and its history), prints and feed messages
   without re-sent copies, distinct index export lines with the typed index
   table and its rejects, daily bars, and the sector label report.
2. Rebuild every report into ``<out>/reports/<name>``, from the current tables
   or, where it tells what was known when, from the feeds as delivered.

Re-running on the same inputs rewrites the same tables. The returned
manifest lists each written table with its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import returns, trend
from marketlens.plans import company_reports as co
from marketlens.plans import discovery_reports as found
from marketlens.plans import feed_jobs
from marketlens.plans import market_reports as mk
from marketlens.plans import price_reports as px
from marketlens.plans import rotation_reports as rot
from marketlens.plans import study_reports as studies
from marketlens.plans.feed_reports import (
    index_daily_returns,
    index_ma_cross_signal,
    index_monthly_regime,
    index_monthly_returns,
    index_yearly_returns,
)
from marketlens.sinks.tables import overwrite_table
from marketlens.sources.tables import read_table, table_path

# Reports rebuilt from the current tables, by table name.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "company_count": co.company_count,
    "companies_profile": co.companies_profile,
    "daily_prices_profile": co.daily_prices_profile,
    "top_market_cap": co.top_market_cap,
    "top_market_cap_billions": co.top_market_cap_billions,
    "top_dividend_yield": co.top_dividend_yield,
    "screen_value_income": co.screen_value_income,
    "screen_sector_dividend": co.screen_sector_dividend,
    "screen_large_cap_value": co.screen_large_cap_value,
    "valuation_category": co.valuation_category,
    "pe_histogram": co.pe_histogram,
    "rank_in_sector": co.rank_in_sector,
    "top3_per_sector": co.top3_per_sector,
    "sector_leaders": co.sector_leaders,
    "sector_counts": co.sector_counts,
    "sector_avg_pe": co.sector_avg_pe,
    "sector_cap_share": co.sector_cap_share,
    "sector_fundamentals": co.sector_fundamentals,
    "sector_summary": co.sector_summary,
    "sector_trillions_pe": co.sector_trillions_pe,
    "sector_trillions_count": co.sector_trillions_count,
    "sector_relative_valuation": co.sector_relative_valuation,
    "daily_returns": px.daily_returns,
    "monthly_return_stats": px.monthly_return_stats,
    "monthly_return_volatility": px.monthly_return_volatility,
    "monthly_ranks": px.monthly_ranks,
    "monthly_returns": px.monthly_returns,
    "yearly_returns": px.yearly_returns,
    "yearly_returns_by_day": px.yearly_returns_by_day,
    "monthly_avg_close": px.monthly_avg_close,
    "monthly_range_points": px.monthly_range_points,
    "monthly_range_pct": px.monthly_range_pct,
    "monthly_regime_2pct": px.monthly_regime_2pct,
    "monthly_regime_1pct": px.monthly_regime_1pct,
    "monthly_regime_first_last": px.monthly_regime_first_last,
    "moving_average_50": px.moving_average_50,
    "ma_cross_signal": px.ma_cross_signal,
    "ma_cross_counts": px.ma_cross_counts,
    "ma_cross_events": px.ma_cross_events,
    "trend_day_counts": px.trend_day_counts,
    "trend_return_stats": px.trend_return_stats,
    "latest_ma_signals": px.latest_ma_signals,
    "latest_trend_signals": px.latest_trend_signals,
    "sector_month_grid": rot.sector_month_grid,
    "sector_by_regime": rot.sector_by_regime,
    "sector_by_signal": rot.sector_by_signal,
    "sector_rotation_rank": rot.sector_rotation_rank,
    "top_sector_companies": rot.top_sector_companies,
    "top_sector_undervalued": rot.top_sector_undervalued,
    "sector_rotation_history": rot.sector_rotation_history,
    "market_breadth": mk.market_breadth,
    "symbol_market_correlation": mk.symbol_market_correlation,
    "symbol_market_beta": mk.symbol_market_beta,
    "sector_monthly_returns": mk.sector_monthly_returns,
    "sector_momentum_rank": mk.sector_momentum_rank,
    "top_monthly_movers": mk.top_monthly_movers,
    "daily_return_quartiles": mk.daily_return_quartiles,
    "traded_symbols_per_day": mk.traded_symbols_per_day,
    "vendor_close_reconciliation": mk.vendor_close_reconciliation,
    "index_daily_returns": index_daily_returns,
    "index_monthly_returns": index_monthly_returns,
    "index_yearly_returns": index_yearly_returns,
    "index_ma_cross_signal": index_ma_cross_signal,
    "index_monthly_regime": index_monthly_regime,
    "yearly_max_drawdown": px.yearly_max_drawdown,
    "rolling_volatility_20": px.rolling_volatility_20,
    "missing_sessions": studies.missing_sessions,
    "trend_following_backtest": studies.trend_following_backtest,
    "sector_momentum_backtest": studies.sector_momentum_backtest,
    "sector_cap_index": studies.sector_cap_index,
    "closest_sector_peers": found.closest_sector_peers,
    "undominated_companies": found.undominated_companies,
    "issuer_name_matches": found.issuer_name_matches,
    "last_higher_close": found.last_higher_close,
    "exponential_trend": found.exponential_trend,
    "volume_bars": found.volume_bars,
    "print_bursts": found.print_bursts,
    "active_symbols_30d": found.active_symbols_30d,
}
# Reports on what was known when: they need the feeds as delivered, not their current state.
HISTORY_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "sector_rotation_backtest": rot.sector_rotation_backtest,
    "sector_rotation_drawdown": rot.sector_rotation_drawdown,
    "restated_monthly_returns": studies.restated_monthly_returns,
    "point_in_time_panel": studies.point_in_time_panel,
    "valuation_return_study": studies.valuation_return_study,
}


def refresh_current_tables(spark: SparkSession, base_dir: str, current_dir: str) -> list[str]:
    """Step 1: ingest every feed into ``current_dir``; returns the written table names."""
    companies = read_table(spark, base_dir, "companies")
    updates = read_table(spark, base_dir, "fundamental_updates")
    sector_codes = read_table(spark, base_dir, "sector_codes")

    feed_jobs.refresh_current_prices(
        spark, read_table(spark, base_dir, "daily_prices"), table_path(current_dir, "daily_prices"), f"{current_dir}/price_rejects"
    )
    overwrite_table(feed_jobs.clean_feed(updates), table_path(current_dir, "fundamental_updates"))
    feed_jobs.apply_fundamentals(
        companies, updates, table_path(current_dir, "companies"), f"{current_dir}/fundamentals_history"
    )
    prints = read_table(spark, base_dir, "trade_prints").dropDuplicates(["print_id"])
    overwrite_table(prints, table_path(current_dir, "trade_prints"))
    feed_jobs.build_daily_bars(read_table(spark, current_dir, "trade_prints"), f"{current_dir}/daily_bars")
    raw_index = read_table(spark, base_dir, "index_levels").dropDuplicates()
    overwrite_table(raw_index, table_path(current_dir, "index_levels"))
    feed_jobs.ingest_index_exports(raw_index, f"{current_dir}/index_series", f"{current_dir}/index_rejects")
    overwrite_table(sector_codes, table_path(current_dir, "sector_codes"))
    feed_jobs.check_sector_labels(companies, sector_codes, f"{current_dir}/sector_label_report")
    return [
        "daily_prices.parquet",
        "price_rejects",
        "fundamental_updates.parquet",
        "companies.parquet",
        "fundamentals_history",
        "trade_prints.parquet",
        "daily_bars",
        "index_levels.parquet",
        "index_series",
        "index_rejects",
        "sector_codes.parquet",
        "sector_label_report",
    ]


@contextmanager
def kept(*frames: DataFrame) -> Iterator[None]:
    """Keep the rows of ``frames``, in memory as far as they fit, until the block ends.

    Spark then reads the kept rows in every query that contains the same steps,
    so a report needs no other code to share them. They are worked out before the
    block begins, as reports that run side by side would each do so themselves.
    """
    try:
        for frame in frames:
            frame.persist().count()
        yield
    finally:
        for frame in reversed(frames):
            frame.unpersist()


def run_refresh(spark: SparkSession, base_dir: str, out_dir: str, parallel_reports: int = 4) -> DataFrame:
    """Run both steps and return the manifest (table, rows) of what was written.

    The reports are independent of each other, so up to ``parallel_reports``
    of them are submitted at once from driver threads; Spark runs their jobs
    side by side and the cluster stays busy while small reports finish.

    Most of them start from the same closes, daily returns, moving sums or
    prints. These are worked out once and kept for as long as reports need them.
    """
    current_dir = f"{out_dir}/current"
    written = [f"current/{t}" for t in refresh_current_tables(spark, base_dir, current_dir)]

    def rebuild(name: str) -> str:
        report = REPORTS[name](spark, current_dir) if name in REPORTS else HISTORY_REPORTS[name](spark, base_dir)
        overwrite_table(report, f"{out_dir}/reports/{name}")
        return f"reports/{name}"

    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        series = px.closes(spark, current_dir)
        with kept(series, returns.with_daily_return(series), trend.with_moving_sums(series), mk.bar_prints(spark, current_dir)):
            written += pool.map(rebuild, REPORTS)
        with kept(px.closes(spark, base_dir)):
            written += pool.map(rebuild, HISTORY_REPORTS)
        counts = list(pool.map(lambda t: (t, spark.read.parquet(f"{out_dir}/{t}").count()), written))
    return spark.createDataFrame(counts, "table string, rows bigint").orderBy(F.col("table"))
