"""Reports on the company fundamentals snapshot: counts, previews, profiles,
top-k lists, screens, valuation labels, ranks and sector roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import rounded, scaled_round
from marketlens.operators import companies as ops
from marketlens.operators import sectors
from marketlens.operators.profile import profile_columns
from marketlens.sources.tables import read_table

TECH = "Information Technology"
FINANCIALS = "Financials"


def _companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "companies")


def company_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of companies in the snapshot."""
    return _companies(spark, base_dir).agg(F.count(F.lit(1)).alias("count"))


def companies_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten snapshot rows for a quick look (any ten)."""
    return _companies(spark, base_dir).limit(10)


def prices_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five raw daily price deliveries for a quick look (any five)."""
    return read_table(spark, base_dir, "daily_prices").limit(5)


def companies_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot column with its position, type and non-NULL count."""
    return profile_columns(_companies(spark, base_dir))


def daily_prices_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each price-delivery column with its position, type and non-NULL count."""
    return profile_columns(read_table(spark, base_dir, "daily_prices"))


def top_market_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest companies by cap (NULL cap first)."""
    return ops.top_k(_companies(spark, base_dir), "market_cap", 10, ["name", "sector", "market_cap"])


def top_market_cap_billions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest companies, cap in billions and P/E rounded to cents."""
    top = ops.top_k(_companies(spark, base_dir), "market_cap", 10, ["name", "sector", "market_cap", "price_earnings"])
    return top.select(
        "name",
        "sector",
        scaled_round(F.col("market_cap"), 9, 2).alias("market_cap_billion"),
        rounded(F.col("price_earnings"), 2).alias("pe_ratio"),
    )


def top_dividend_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest reported dividend yields."""
    return ops.top_k(_companies(spark, base_dir), "dividend_yield", 10, ["name", "sector", "dividend_yield"], drop_nulls=True)


def screen_value_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """P/E below 20 and yield above 3 percent, highest yield first."""
    return ops.screen(
        _companies(spark, base_dir),
        ["name", "sector", "market_cap", "price_earnings", "dividend_yield"],
        [F.col("dividend_yield").desc_nulls_first()],
        pe_below=20,
        yield_above=3,
    )


def screen_sector_dividend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Information Technology companies yielding above 2 percent, largest first."""
    return ops.screen(
        _companies(spark, base_dir),
        ["name", "sector", "market_cap", "dividend_yield", "price_earnings"],
        [F.col("market_cap").desc_nulls_first()],
        sector=TECH,
        yield_above=2,
    )


def screen_large_cap_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Financials with P/E between 10 and 20 and cap above 50 billion, cheapest first."""
    return ops.screen(
        _companies(spark, base_dir),
        ["name", "sector", "market_cap", "price_earnings"],
        [F.col("price_earnings").asc_nulls_last()],
        sector=FINANCIALS,
        pe_between=(10, 20),
        cap_above=50 * 10**9,
    )


def valuation_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company that reports a P/E with its valuation band."""
    labelled = ops.classify_valuation(_companies(spark, base_dir))
    return labelled.select("name", "sector", "market_cap", "price_earnings", "valuation_category").orderBy(
        F.col("sector").asc_nulls_last(), F.col("valuation_category").asc_nulls_last()
    )


def pe_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies per P/E bucket, largest bucket first."""
    return ops.pe_histogram(_companies(spark, base_dir)).orderBy(F.col("companies_count").desc())


def rank_in_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every company's cap rank within its sector."""
    ranked = ops.rank_within(_companies(spark, base_dir), "sector", "market_cap", rank_col="rank_in_sector")
    return ranked.select("sector", "name", "market_cap", "rank_in_sector")


def top3_per_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three largest companies of each sector, ties included."""
    ranked = ops.rank_within(_companies(spark, base_dir), "sector", "market_cap", top=3, rank_col="rank_in_sector")
    return ranked.select("name", "sector", "market_cap", "rank_in_sector")


def sector_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest company of each sector, ties included, largest first."""
    ranked = ops.rank_within(_companies(spark, base_dir), "sector", "market_cap", top=1)
    return ranked.select("sector", F.col("name").alias("top_company"), "market_cap").orderBy(
        F.col("market_cap").desc_nulls_first()
    )


def sector_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies per sector, most first."""
    rolled = sectors.sector_rollup(_companies(spark, base_dir))
    return rolled.select("sector", F.col("companies").alias("company_count")).orderBy(F.col("company_count").desc())


def sector_avg_pe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean P/E per sector over companies that report one."""
    reporting = _companies(spark, base_dir).where(F.col("price_earnings").isNotNull())
    rolled = sectors.sector_rollup(reporting)
    return rolled.select("sector", rounded(F.col("pe_mean"), 2).alias("avg_pe")).orderBy(F.col("avg_pe").desc_nulls_first())


def sector_cap_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Information Technology's share of the total cap, in percent."""
    return sectors.cap_share(_companies(spark, base_dir), TECH).select(rounded(F.col("share_pct"), 2).alias("tech_share_percent"))


def sector_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean P/E, mean yield and total cap (whole units) per sector."""
    rolled = sectors.sector_rollup(_companies(spark, base_dir))
    return rolled.select(
        "sector",
        rounded(F.col("pe_mean"), 2).alias("avg_pe_ratio"),
        rounded(F.col("yield_mean"), 2).alias("avg_dividend_yield"),
        rounded(F.col("cap_total"), 0).alias("total_market_cap"),
    ).orderBy(F.col("total_market_cap").desc_nulls_first())


def summarize_sectors(companies: DataFrame) -> DataFrame:
    """Company count, mean P/E, mean yield and total cap per sector."""
    rolled = sectors.sector_rollup(companies)
    return rolled.select(
        "sector",
        F.col("companies").alias("total_companies"),
        rounded(F.col("pe_mean"), 2).alias("avg_pe_ratio"),
        rounded(F.col("yield_mean"), 2).alias("avg_dividend_yield"),
        rounded(F.col("cap_total"), 2).alias("total_market_cap"),
    ).orderBy(F.col("total_market_cap").desc_nulls_first())


def sector_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company count, mean P/E, mean yield and total cap per sector."""
    return summarize_sectors(_companies(spark, base_dir))


def sector_trillions_pe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total cap in trillions (unrounded) and mean P/E per sector."""
    rolled = sectors.sector_rollup(_companies(spark, base_dir))
    return rolled.select(
        "sector",
        (F.col("cap_total").cast("double") / F.lit(1e12)).alias("total_market_cap_trillion"),
        rounded(F.col("pe_mean"), 2).alias("avg_pe"),
    ).orderBy(F.col("total_market_cap_trillion").desc_nulls_first())


def sector_trillions_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total cap in trillions (rounded) and company count per sector."""
    rolled = sectors.sector_rollup(_companies(spark, base_dir))
    return rolled.select(
        "sector",
        scaled_round(F.col("cap_total"), 12, 2).alias("total_market_cap_trillion"),
        F.col("companies").alias("total_companies"),
    ).orderBy(F.col("total_market_cap_trillion").desc_nulls_first())


def sector_relative_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sector's mean P/E against the market-wide mean, cheapest first."""
    rel = sectors.relative_valuation(_companies(spark, base_dir))
    return rel.select("sector", "avg_pe", "market_pe", "relative_valuation").orderBy(F.col("avg_pe").asc_nulls_last())
