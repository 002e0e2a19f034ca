"""Reference SQL for the report queries, in DuckDB dialect.

Each constant states independently what one report returns, over views named
like the input tables (``companies``, ``daily_prices``, ...). The test suite
runs them in DuckDB and compares the rows with the Spark queries.

DuckDB evaluates decimal means and divisions in floating point, so every
rounded ratio here is written in integers: for n / d with d > 0, rounded half
away from zero to k places, ``sign(n) * ((2 |n| 10^k + d) // (2 d)) / 10^k``.
"""

from __future__ import annotations


def r_ratio(n: str, d: str, digits: int = 2) -> str:
    """SQL for round-half-away-from-zero(n / d, digits) of integer expressions, as a double."""
    k = 10**digits
    return f"(CAST(SIGN({n}) * ((2 * ABS({n}) * {k} + NULLIF({d}, 0)) // (2 * NULLIF({d}, 0))) AS DOUBLE) / {k})"


def r_mean6(col: str, digits: int = 2) -> str:
    """Exact mean of a decimal(18,6) column, rounded."""
    return r_ratio(f"CAST(SUM({col}) * 1000000 AS HUGEINT)", f"(COUNT({col}) * 1000000)", digits)


def month(col: str = "trade_date") -> str:
    return f"CAST(DATE_TRUNC('month', {col}) AS DATE)"


def year(col: str = "trade_date") -> str:
    return f"CAST(DATE_TRUNC('year', {col}) AS DATE)"


# Current deliveries, the close series in cents, and daily returns.
CURRENT = "cur AS (SELECT * FROM daily_prices QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) = 1)"
SERIES = "px AS (SELECT symbol, trade_date, close_price, CAST(close_price * 100 AS HUGEINT) AS c FROM cur WHERE close_price > 0)"
RETURNS = (
    "rt AS (SELECT *, LAG(c) OVER (PARTITION BY symbol ORDER BY trade_date) AS pc,"
    " LAG(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM px)"
)
R2_RET = r_ratio("(c - pc) * 100", "pc")
RET_DOUBLE = "((c - pc) * 100.0 / pc)"
MOVING = (
    "mv AS (SELECT *,"
    " SUM(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,"
    " COUNT(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,"
    " SUM(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS s200,"
    " COUNT(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS n200"
    " FROM rt)"
)
MA50 = r_ratio("s50", "n50 * 100")
MA200 = r_ratio("s200", "n200 * 100")
TWO_STATE = "CASE WHEN s50 * n200 > s200 * n50 THEN 'Bullish' ELSE 'Bearish' END"

# ---------------------------------------------------------------- companies

COMPANY_COUNT = "SELECT COUNT(*) AS count FROM companies"

TOP_MARKET_CAP = """
SELECT name, sector, market_cap FROM companies
ORDER BY market_cap DESC NULLS FIRST, name ASC NULLS LAST, symbol ASC NULLS LAST LIMIT 10
"""

TOP_MARKET_CAP_BILLIONS = f"""
SELECT name, sector,
       {r_ratio("CAST(market_cap * 100 AS HUGEINT)", "CAST(100000000000 AS HUGEINT)")} AS market_cap_billion,
       CAST(ROUND(price_earnings, 2) AS DOUBLE) AS pe_ratio
FROM companies
ORDER BY market_cap DESC NULLS FIRST, name ASC NULLS LAST, symbol ASC NULLS LAST LIMIT 10
"""

TOP_DIVIDEND_YIELD = """
SELECT name, sector, dividend_yield FROM companies WHERE dividend_yield IS NOT NULL
ORDER BY dividend_yield DESC, name ASC NULLS LAST, symbol ASC NULLS LAST LIMIT 10
"""

SCREEN_VALUE_INCOME = """
SELECT name, sector, market_cap, price_earnings, dividend_yield FROM companies
WHERE price_earnings < 20 AND dividend_yield > 3
"""

SCREEN_SECTOR_DIVIDEND = """
SELECT name, sector, market_cap, dividend_yield, price_earnings FROM companies
WHERE sector = 'Information Technology' AND dividend_yield > 2
"""

SCREEN_LARGE_CAP_VALUE = """
SELECT name, sector, market_cap, price_earnings FROM companies
WHERE sector = 'Financials' AND price_earnings BETWEEN 10 AND 20 AND market_cap > 50000000000
"""

VALUATION_CATEGORY = """
SELECT name, sector, market_cap, price_earnings,
       CASE WHEN price_earnings < 15 THEN 'Undervalued'
            WHEN price_earnings <= 25 THEN 'Fairly Valued'
            ELSE 'Overvalued' END AS valuation_category
FROM companies WHERE price_earnings IS NOT NULL
"""

PE_HISTOGRAM = """
SELECT CASE WHEN price_earnings < 10 THEN 'Low P/E (<10)'
            WHEN price_earnings <= 20 THEN 'Mid P/E (10-20)'
            WHEN price_earnings <= 40 THEN 'High P/E (20-40)'
            ELSE 'Very High P/E (>40)' END AS pe_bucket,
       COUNT(*) AS companies_count
FROM companies GROUP BY 1
"""

RANK_IN_SECTOR = """
SELECT a.sector, a.name, a.market_cap,
       CAST(1 + (SELECT COUNT(*) FROM companies b
                 WHERE b.sector IS NOT DISTINCT FROM a.sector
                   AND ((b.market_cap IS NULL AND a.market_cap IS NOT NULL) OR b.market_cap > a.market_cap)) AS BIGINT)
         AS rank_in_sector
FROM companies a
"""

TOP3_PER_SECTOR = f"SELECT name, sector, market_cap, rank_in_sector FROM ({RANK_IN_SECTOR}) WHERE rank_in_sector <= 3"

SECTOR_LEADERS = f"SELECT sector, name AS top_company, market_cap FROM ({RANK_IN_SECTOR}) WHERE rank_in_sector = 1"

SECTOR_COUNTS = "SELECT sector, COUNT(*) AS company_count FROM companies GROUP BY sector"

SECTOR_AVG_PE = f"""
SELECT sector, {r_mean6("price_earnings")} AS avg_pe FROM companies
WHERE price_earnings IS NOT NULL GROUP BY sector
"""

SECTOR_CAP_SHARE = f"""
SELECT {r_ratio("CAST(SUM(CASE WHEN sector = 'Information Technology' THEN market_cap END) * 10000 AS HUGEINT)",
                "CAST(SUM(market_cap) * 100 AS HUGEINT)")} AS tech_share_percent
FROM companies
"""

SECTOR_FUNDAMENTALS = f"""
SELECT sector, {r_mean6("price_earnings")} AS avg_pe_ratio, {r_mean6("dividend_yield")} AS avg_dividend_yield,
       CAST(ROUND(SUM(market_cap), 0) AS DOUBLE) AS total_market_cap
FROM companies GROUP BY sector
"""

SECTOR_SUMMARY = f"""
SELECT sector, COUNT(*) AS total_companies, {r_mean6("price_earnings")} AS avg_pe_ratio,
       {r_mean6("dividend_yield")} AS avg_dividend_yield, CAST(SUM(market_cap) AS DOUBLE) AS total_market_cap
FROM companies GROUP BY sector
"""

SECTOR_TRILLIONS_PE = f"""
SELECT sector, CAST(SUM(market_cap) AS DOUBLE) / 1e12 AS total_market_cap_trillion, {r_mean6("price_earnings")} AS avg_pe
FROM companies GROUP BY sector
"""

SECTOR_TRILLIONS_COUNT = f"""
SELECT sector, {r_ratio("CAST(SUM(market_cap) * 100 AS HUGEINT)", "CAST(100000000000000 AS HUGEINT)")} AS total_market_cap_trillion,
       COUNT(*) AS total_companies
FROM companies GROUP BY sector
"""

SECTOR_RELATIVE_VALUATION = f"""
WITH s AS (SELECT sector, {r_mean6("price_earnings")} AS avg_pe FROM companies GROUP BY sector),
     m AS (SELECT {r_mean6("price_earnings")} AS market_pe FROM companies)
SELECT sector, avg_pe, market_pe,
       CASE WHEN avg_pe < market_pe THEN 'Undervalued' WHEN avg_pe > market_pe THEN 'Overvalued'
            ELSE 'Fairly Valued' END AS relative_valuation
FROM s CROSS JOIN m
"""

COMPANIES_PROFILE = """
SELECT * FROM (VALUES
  (1, 'company_id', 'bigint', (SELECT COUNT(company_id) FROM companies)),
  (2, 'symbol', 'string', (SELECT COUNT(symbol) FROM companies)),
  (3, 'name', 'string', (SELECT COUNT(name) FROM companies)),
  (4, 'sector', 'string', (SELECT COUNT(sector) FROM companies)),
  (5, 'market_cap', 'decimal(20,2)', (SELECT COUNT(market_cap) FROM companies)),
  (6, 'price_earnings', 'decimal(18,6)', (SELECT COUNT(price_earnings) FROM companies)),
  (7, 'dividend_yield', 'decimal(18,6)', (SELECT COUNT(dividend_yield) FROM companies)),
  (8, 'updated_at', 'timestamp_ntz', (SELECT COUNT(updated_at) FROM companies))
) t(ordinal_position, column_name, data_type, non_null_count)
"""

DAILY_PRICES_PROFILE = """
SELECT * FROM (VALUES
  (1, 'symbol', 'string', (SELECT COUNT(symbol) FROM daily_prices)),
  (2, 'trade_date', 'date', (SELECT COUNT(trade_date) FROM daily_prices)),
  (3, 'open_price', 'decimal(12,2)', (SELECT COUNT(open_price) FROM daily_prices)),
  (4, 'high_price', 'decimal(12,2)', (SELECT COUNT(high_price) FROM daily_prices)),
  (5, 'low_price', 'decimal(12,2)', (SELECT COUNT(low_price) FROM daily_prices)),
  (6, 'close_price', 'decimal(12,2)', (SELECT COUNT(close_price) FROM daily_prices)),
  (7, 'volume', 'bigint', (SELECT COUNT(volume) FROM daily_prices)),
  (8, 'source', 'string', (SELECT COUNT(source) FROM daily_prices)),
  (9, 'loaded_at', 'timestamp_ntz', (SELECT COUNT(loaded_at) FROM daily_prices))
) t(ordinal_position, column_name, data_type, non_null_count)
"""

# ------------------------------------------------------------------- prices

DAILY_RETURNS = f"""
WITH {CURRENT}, {SERIES}, {RETURNS}
SELECT symbol, trade_date, close_price, prev_close, {R2_RET} AS daily_return_pct FROM rt
"""

MONTHLY_RETURN_STATS = f"""
WITH {CURRENT}, {SERIES}, {RETURNS},
     d AS (SELECT symbol, {month()} AS month_start, CAST(ROUND({R2_RET} * 100) AS HUGEINT) AS h FROM rt WHERE pc IS NOT NULL)
SELECT symbol, month_start, {r_ratio("SUM(h)", "COUNT(h) * 100")} AS avg_monthly_return_pct,
       CAST(SUM(h) AS DOUBLE) / 100 AS cum_monthly_return_pct
FROM d GROUP BY symbol, month_start
"""

MONTHLY_RETURN_VOLATILITY = f"""
WITH {CURRENT}, {SERIES}, {RETURNS},
     d AS (SELECT symbol, {month()} AS month_start, CAST(ROUND({R2_RET} * 100) AS HUGEINT) AS h FROM rt WHERE pc IS NOT NULL)
SELECT symbol, month_start, {r_ratio("SUM(h)", "COUNT(h) * 100")} AS avg_monthly_return_pct,
       CAST(SUM(h) AS DOUBLE) / 100 AS cum_monthly_return_pct,
       ROUND(STDDEV_SAMP(h / 100.0), 2) AS monthly_volatility_pct
FROM d GROUP BY symbol, month_start
"""

MONTHLY_RANKS = f"""
WITH {CURRENT}, {SERIES}, {RETURNS},
     m AS (SELECT symbol, {month()} AS month_start, ROUND(SUM({RET_DOUBLE}), 2) AS cum_monthly_return_pct,
                  ROUND(STDDEV_SAMP({RET_DOUBLE}), 2) AS monthly_volatility_pct
           FROM rt WHERE pc IS NOT NULL GROUP BY 1, 2)
SELECT *, RANK() OVER (PARTITION BY symbol ORDER BY cum_monthly_return_pct DESC NULLS FIRST) AS return_rank,
          RANK() OVER (PARTITION BY symbol ORDER BY monthly_volatility_pct DESC NULLS FIRST) AS volatility_rank
FROM m
"""

FIRST_LAST = (
    "fl AS (SELECT symbol, {period} AS period_start, ARG_MIN(c, trade_date) AS fc, ARG_MAX(c, trade_date) AS lc"
    " FROM px GROUP BY 1, 2)"
)

MONTHLY_RETURNS = f"""
WITH {CURRENT}, {SERIES}, {FIRST_LAST.format(period=month())}
SELECT symbol, period_start AS month_start, {r_ratio("(lc - fc) * 100", "fc")} AS monthly_return FROM fl
"""

YEARLY_RETURNS = f"""
WITH {CURRENT}, {SERIES}, {FIRST_LAST.format(period=year())}
SELECT symbol, period_start AS year_start, CAST(fc AS DOUBLE) / 100 AS year_open, CAST(lc AS DOUBLE) / 100 AS year_close,
       {r_ratio("(lc - fc) * 100", "fc")} AS yearly_return_pct FROM fl
"""

YEARLY_RETURNS_BY_DAY = f"""
WITH {CURRENT}, {SERIES}, {FIRST_LAST.format(period=year())},
     y AS (SELECT symbol, period_start AS year_start, CAST(fc AS DOUBLE) / 100 AS year_open,
                  CAST(lc AS DOUBLE) / 100 AS year_close, {r_ratio("(lc - fc) * 100", "fc")} AS yearly_return_pct FROM fl)
SELECT y.* FROM y JOIN px ON px.symbol = y.symbol AND {year("px.trade_date")} = y.year_start
"""

MONTHLY_AVG_CLOSE = f"""
WITH {CURRENT}, {SERIES}
SELECT symbol, {month()} AS month_start, {r_ratio("SUM(c)", "COUNT(c) * 100")} AS avg_close_price FROM px GROUP BY 1, 2
"""

MONTHLY_RANGE_POINTS = f"""
WITH {CURRENT}, {SERIES}
SELECT symbol, {month()} AS month_start, CAST(MAX(c) - MIN(c) AS DOUBLE) / 100 AS monthly_volatility FROM px GROUP BY 1, 2
"""

RANGE = f"rg AS (SELECT symbol, {month()} AS month_start, {r_ratio('(MAX(c) - MIN(c)) * 100', 'MIN(c)')} AS monthly_return FROM px GROUP BY 1, 2)"

MONTHLY_RANGE_PCT = f"WITH {CURRENT}, {SERIES}, {RANGE} SELECT * FROM rg"

MONTHLY_REGIME_2PCT = f"""
WITH {CURRENT}, {SERIES}, {RANGE}
SELECT *, CASE WHEN monthly_return > 2 THEN 'Bull Month' WHEN monthly_return < -2 THEN 'Bear Month' ELSE 'Flat Month' END
  AS market_regime FROM rg
"""

MONTHLY_REGIME_1PCT = f"""
WITH {CURRENT}, {SERIES}, {RANGE}
SELECT *, CASE WHEN monthly_return > 1 THEN 'Bull' WHEN monthly_return < -1 THEN 'Bear' ELSE 'Flat' END AS market_regime FROM rg
"""

MONTHLY_REGIME_FIRST_LAST = f"""
WITH {CURRENT}, {SERIES}, {FIRST_LAST.format(period=month())},
     r AS (SELECT symbol, period_start AS month_start, {r_ratio("(lc - fc) * 100", "fc")} AS monthly_return FROM fl)
SELECT *, CASE WHEN monthly_return > 2 THEN 'Bull Month' WHEN monthly_return < -2 THEN 'Bear Month' ELSE 'Flat Month' END
  AS market_regime FROM r
"""

MOVING_AVERAGE_50 = f"""
WITH {CURRENT}, {SERIES}, {RETURNS}, {MOVING}
SELECT symbol, trade_date, close_price, {MA50} AS moving_avg_50 FROM mv
"""

MA_CROSS_SIGNAL = f"""
WITH {CURRENT}, {SERIES}, {RETURNS}, {MOVING},
     s AS (SELECT symbol, trade_date, close_price, {MA50} AS ma_50, {MA200} AS ma_200 FROM mv)
SELECT *, CASE WHEN ma_50 > ma_200 THEN 'Golden Cross (Bullish)' WHEN ma_50 < ma_200 THEN 'Death Cross (Bearish)'
               ELSE 'Neutral' END AS signal FROM s
"""

MA_CROSS_COUNTS = f"SELECT symbol, signal, COUNT(*) AS occurrences FROM ({MA_CROSS_SIGNAL}) GROUP BY 1, 2"

TREND_DAY_COUNTS = f"""
WITH {CURRENT}, {SERIES}, {RETURNS}, {MOVING}
SELECT symbol, {TWO_STATE} AS signal, COUNT(*) AS days_count FROM mv GROUP BY 1, 2
"""

TREND_RETURN_STATS = f"""
WITH {CURRENT}, {SERIES}, {RETURNS}, {MOVING}
SELECT symbol, {TWO_STATE} AS signal,
       ROUND(AVG({RET_DOUBLE}), 3) AS avg_daily_return, ROUND(STDDEV_SAMP({RET_DOUBLE}), 3) AS volatility
FROM mv WHERE pc IS NOT NULL GROUP BY 1, 2
"""

LATEST_MA_SIGNALS = f"""
SELECT symbol, trade_date, close_price, ma_50 AS ma50, ma_200 AS ma200,
       CASE WHEN ma_50 > ma_200 THEN 'Bullish' WHEN ma_50 < ma_200 THEN 'Bearish' ELSE 'Neutral' END AS market_signal
FROM ({MA_CROSS_SIGNAL}) QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 10
"""

LATEST_TREND_SIGNALS = f"""
WITH {CURRENT}, {SERIES}, {RETURNS}, {MOVING}
SELECT symbol, trade_date, {TWO_STATE} AS market_signal FROM mv
QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY trade_date DESC) <= 20
"""

# ------------------------------------------------------------- rotation

BENCH = (
    f"{CURRENT}, {SERIES}, {RETURNS}, {MOVING},"
    " b AS (SELECT * FROM mv WHERE symbol = 'XMKT')"
)
ROLLUP = (
    f"sr AS (SELECT sector, {r_mean6('price_earnings')} AS avg_pe, {r_mean6('dividend_yield')} AS avg_yield,"
    " CAST(SUM(market_cap) AS DOUBLE) AS total_sector_cap FROM companies GROUP BY sector)"
)

SECTOR_MONTH_GRID = f"""
WITH {BENCH},
     m AS (SELECT {month()} AS month_start, ROUND(SUM({RET_DOUBLE}), 2) AS monthly_return FROM b WHERE pc IS NOT NULL GROUP BY 1),
     s AS (SELECT sector, SUM(market_cap) AS total_market_cap, {r_mean6('price_earnings')} AS avg_pe,
                  {r_mean6('dividend_yield')} AS avg_dividend FROM companies GROUP BY sector)
SELECT s.sector, s.total_market_cap, s.avg_pe, s.avg_dividend, m.month_start, m.monthly_return FROM s CROSS JOIN m
"""

SECTOR_BY_REGIME = f"""
WITH {BENCH},
     rg AS (SELECT {month()} AS month_start, {r_ratio('(MAX(c) - MIN(c)) * 100', 'MIN(c)')} AS rng FROM b GROUP BY 1),
     k AS (SELECT CASE WHEN rng > 2 THEN 'Bull' WHEN rng < -2 THEN 'Bear' ELSE 'Flat' END AS market_regime, COUNT(*) AS months
           FROM rg GROUP BY 1),
     s AS (SELECT sector, {r_mean6('price_earnings')} AS avg_pe_ratio, {r_mean6('dividend_yield')} AS avg_dividend_yield,
                  SUM(market_cap) AS cap FROM companies GROUP BY sector)
SELECT k.market_regime, s.sector, s.avg_pe_ratio, s.avg_dividend_yield, CAST(s.cap * k.months AS DOUBLE) AS total_market_cap
FROM s CROSS JOIN k
"""

SECTOR_BY_SIGNAL = f"""
WITH {BENCH}, {ROLLUP}, l AS (SELECT DISTINCT {TWO_STATE} AS market_signal FROM b)
SELECT sr.*, l.market_signal FROM sr CROSS JOIN l
"""

SECTOR_ROTATION_RANK = f"""
WITH {BENCH}, {ROLLUP},
     l AS (SELECT {TWO_STATE} AS market_signal FROM b ORDER BY trade_date DESC LIMIT 1)
SELECT sr.*, l.market_signal,
       RANK() OVER (ORDER BY CASE WHEN l.market_signal = 'Bullish' THEN sr.total_sector_cap ELSE sr.avg_yield END
                    DESC NULLS FIRST) AS sector_rank
FROM sr CROSS JOIN l
"""

TOP_SECTOR_COMPANIES = f"""
WITH r AS ({SECTOR_ROTATION_RANK})
SELECT c.name, c.sector, c.market_cap, c.price_earnings, c.dividend_yield
FROM companies c JOIN r ON c.sector = r.sector AND r.sector_rank = 1
ORDER BY c.market_cap DESC NULLS FIRST, c.name ASC NULLS LAST, c.symbol ASC NULLS LAST LIMIT 10
"""

TOP_SECTOR_UNDERVALUED = f"""
WITH r AS ({SECTOR_ROTATION_RANK})
SELECT c.name, c.sector, c.market_cap, c.price_earnings, c.dividend_yield
FROM companies c JOIN r ON c.sector = r.sector AND r.sector_rank = 1
WHERE c.price_earnings < r.avg_pe
ORDER BY c.market_cap DESC NULLS FIRST, c.name ASC NULLS LAST, c.symbol ASC NULLS LAST LIMIT 10
"""

SECTOR_ROTATION_HISTORY = f"""
WITH {BENCH}, {ROLLUP},
     d AS (SELECT trade_date, {TWO_STATE} AS market_signal FROM b),
     g AS (SELECT d.trade_date, d.market_signal, sr.sector,
                  RANK() OVER (PARTITION BY d.trade_date ORDER BY CASE WHEN d.market_signal = 'Bullish'
                               THEN sr.total_sector_cap ELSE sr.avg_yield END DESC NULLS FIRST) AS rk
           FROM d CROSS JOIN sr)
SELECT trade_date, market_signal, sector FROM g WHERE rk = 1
"""

# --------------------------------------------------------------- market

MARKET_BREADTH = f"""
WITH {CURRENT}, {SERIES}, {RETURNS}, {MOVING}
SELECT trade_date, COUNT(*) AS symbols, COUNT(CASE WHEN c > pc THEN 1 END) AS advancers,
       COUNT(CASE WHEN c < pc THEN 1 END) AS decliners, COUNT(CASE WHEN s50 * n200 > s200 * n50 THEN 1 END) AS bullish
FROM mv GROUP BY trade_date
"""

SYMBOL_MARKET_CORRELATION = f"""
WITH {CURRENT}, {SERIES}, {RETURNS},
     r AS (SELECT symbol, trade_date, {RET_DOUBLE} AS x FROM rt),
     m AS (SELECT trade_date, x AS y FROM r WHERE symbol = 'XMKT' AND x IS NOT NULL),
     p AS (SELECT r.symbol, CASE WHEN m.y IS NOT NULL THEN r.x END AS x, CASE WHEN r.x IS NOT NULL THEN m.y END AS y
           FROM r LEFT JOIN m ON r.trade_date = m.trade_date WHERE r.symbol <> 'XMKT')
SELECT symbol, COUNT(x) AS pairs,
       CASE WHEN COUNT(x) >= 2 AND MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN CORR(x, y) END AS correlation
FROM p GROUP BY symbol
"""

# Beta: the slope of the symbol's returns on the market's over the pairs.
SYMBOL_MARKET_BETA = f"""
WITH {CURRENT}, {SERIES}, {RETURNS},
     r AS (SELECT symbol, trade_date, {RET_DOUBLE} AS x FROM rt),
     m AS (SELECT trade_date, x AS y FROM r WHERE symbol = 'XMKT' AND x IS NOT NULL),
     p AS (SELECT r.symbol, CASE WHEN m.y IS NOT NULL THEN r.x END AS x, CASE WHEN r.x IS NOT NULL THEN m.y END AS y
           FROM r LEFT JOIN m ON r.trade_date = m.trade_date WHERE r.symbol <> 'XMKT')
SELECT symbol, COUNT(x) AS pairs,
       CASE WHEN COUNT(x) >= 2 AND MIN(y) < MAX(y) THEN REGR_SLOPE(x, y) END AS beta
FROM p GROUP BY symbol
"""

SECTOR_MONTHLY_RETURNS = f"""
WITH {CURRENT}, {SERIES}, {FIRST_LAST.format(period=month())},
     j AS (SELECT co.sector, fl.period_start AS month_start, fl.fc, fl.lc FROM fl JOIN companies co ON co.symbol = fl.symbol)
SELECT sector, month_start, COUNT(*) AS symbols,
       ROUND(AVG(CAST((lc - fc) * 100 AS DOUBLE) / fc), 2) AS avg_monthly_return
FROM j GROUP BY sector, month_start
"""

# Sector momentum: the sector monthly returns ranked within each month.
SECTOR_MOMENTUM_RANK = f"""
SELECT month_start, RANK() OVER (PARTITION BY month_start ORDER BY avg_monthly_return DESC NULLS FIRST) AS momentum_rank,
       sector, symbols, avg_monthly_return
FROM ({SECTOR_MONTHLY_RETURNS})
"""

TOP_MONTHLY_MOVERS = f"""
WITH {CURRENT}, {SERIES}, {FIRST_LAST.format(period=month())},
     r AS (SELECT symbol, period_start AS month_start, {r_ratio("(lc - fc) * 100", "fc")} AS monthly_return FROM fl)
SELECT month_start, ROW_NUMBER() OVER (PARTITION BY month_start ORDER BY monthly_return DESC, symbol) AS mover_rank,
       symbol, monthly_return
FROM r QUALIFY mover_rank <= 10
"""

DAILY_BARS_FROM_PRINTS = """
WITH p AS (SELECT DISTINCT * FROM trade_prints WHERE NOT is_cancel)
SELECT symbol, CAST(trade_ts AS DATE) AS trade_date,
       ARG_MIN(price, (trade_ts, print_id)) AS open_price, MAX(price) AS high_price, MIN(price) AS low_price,
       ARG_MAX(price, (trade_ts, print_id)) AS close_price, SUM(size) AS volume, COUNT(*) AS print_count
FROM p GROUP BY 1, 2
"""

VENDOR_CLOSE_RECONCILIATION = f"""
WITH {CURRENT}, bars AS ({DAILY_BARS_FROM_PRINTS})
SELECT cur.symbol, cur.trade_date, cur.close_price AS vendor_close, bars.close_price AS print_close,
       bars.close_price - cur.close_price AS diff,
       COALESCE(bars.close_price - cur.close_price <> 0, TRUE) AS mismatch
FROM cur JOIN bars ON cur.symbol = bars.symbol AND cur.trade_date = bars.trade_date
"""

DAILY_PRICES_CURRENT = f"""
WITH {CURRENT}
SELECT *, COALESCE(close_price IS NOT NULL AND close_price > 0 AND
                   (open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR low_price <= high_price), FALSE) AS is_valid
FROM cur
"""

DAILY_PRICES_REJECTS = f"""
WITH {CURRENT}
SELECT symbol, trade_date, close_price, loaded_at,
       CASE WHEN close_price IS NULL THEN 'null_close' WHEN close_price <= 0 THEN 'nonpositive_close'
            ELSE 'high_below_low' END AS reason
FROM cur
WHERE close_price IS NULL OR close_price <= 0
   OR (open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND low_price > high_price)
"""

COMPANIES_SECTOR_CHECK = """
SELECT c.company_id, c.symbol, c.sector, s.sector_name AS matched_sector
FROM companies c
LEFT JOIN sector_codes s ON lower(trim(regexp_replace(c.sector, '^\\s+|\\s+$', '', 'g'))) = lower(s.sector_name)
WHERE c.sector IS NULL OR c.sector NOT IN (SELECT sector_name FROM sector_codes)
"""

# Holding the first-ranked sectors of each benchmark session over the next
# session. The means and the compounding are in floating point here, so this
# statement is compared with a tolerance, not exactly.
# ---------------------------------------------------------- index exports


def _level(col: str) -> str:
    return f"TRY_CAST(replace(trim({col}), ',', '') AS DECIMAL(12,2))"


INDEX_LINES = (
    "ln AS (SELECT DISTINCT * FROM index_levels),"
    " pl AS (SELECT *,"
    " CAST(CASE WHEN export_format = 'v1' AND TRY_CAST(split_part(trim(date_text), '/', 3) AS INTEGER) <= 12"
    " THEN TRY_STRPTIME(trim(date_text), '%Y/%d/%m') ELSE TRY_STRPTIME(trim(date_text), '%Y/%m/%d') END AS DATE) AS trade_date,"
    f" {_level('open_text')} AS open_price, {_level('high_text')} AS high_price,"
    f" {_level('low_text')} AS low_price, {_level('close_text')} AS close_price FROM ln),"
    " rs AS (SELECT *, CASE WHEN close_price IS NULL THEN 'bad_close'"
    " WHEN export_format NOT IN ('v1', 'v2') OR trade_date IS NULL OR open_price IS NULL OR high_price IS NULL"
    " OR low_price IS NULL THEN 'bad_field' END AS own_reason FROM pl),"
    " ok AS (SELECT *, COUNT(*) OVER (PARTITION BY index_code, trade_date) AS lines FROM rs WHERE own_reason IS NULL)"
)

INDEX_LEVELS_INGEST = f"""
WITH {INDEX_LINES}
SELECT index_code, trade_date, open_price, high_price, low_price, close_price FROM ok WHERE lines = 1
"""

INDEX_LEVELS_REJECTS = f"""
WITH {INDEX_LINES}
SELECT index_code, export_format, date_text, close_text, own_reason AS reason FROM rs WHERE own_reason IS NOT NULL
UNION ALL
SELECT index_code, export_format, date_text, close_text, 'conflict' AS reason FROM ok WHERE lines > 1
"""

INDEX_SERIES = (
    f"{INDEX_LINES},"
    " ix AS (SELECT index_code AS symbol, trade_date, close_price, CAST(close_price * 100 AS HUGEINT) AS c FROM ok WHERE lines = 1),"
    " ixr AS (SELECT *, LAG(c) OVER (PARTITION BY symbol ORDER BY trade_date) AS pc,"
    " LAG(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM ix)"
)

INDEX_DAILY_RETURNS = f"""
WITH {INDEX_SERIES}
SELECT symbol AS index_code, trade_date, close_price, prev_close, {R2_RET} AS daily_return_pct FROM ixr
"""

INDEX_MONTHLY_RETURNS = f"""
WITH {INDEX_SERIES},
     fl AS (SELECT symbol, {month()} AS period_start, ARG_MIN(c, trade_date) AS fc, ARG_MAX(c, trade_date) AS lc FROM ix GROUP BY 1, 2)
SELECT symbol AS index_code, period_start AS month_start, {r_ratio("(lc - fc) * 100", "fc")} AS monthly_return FROM fl
"""

INDEX_YEARLY_RETURNS = f"""
WITH {INDEX_SERIES},
     fl AS (SELECT symbol, {year()} AS period_start, ARG_MIN(c, trade_date) AS fc, ARG_MAX(c, trade_date) AS lc FROM ix GROUP BY 1, 2)
SELECT symbol AS index_code, period_start AS year_start, CAST(fc AS DOUBLE) / 100 AS year_open,
       CAST(lc AS DOUBLE) / 100 AS year_close, {r_ratio("(lc - fc) * 100", "fc")} AS yearly_return_pct FROM fl
"""

INDEX_MA_CROSS_SIGNAL = f"""
WITH {INDEX_SERIES},
     mv AS (SELECT *,
       SUM(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
       COUNT(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
       SUM(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS s200,
       COUNT(c) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS n200 FROM ix),
     s AS (SELECT symbol AS index_code, trade_date, close_price, {MA50} AS ma_50, {MA200} AS ma_200 FROM mv)
SELECT *, CASE WHEN ma_50 > ma_200 THEN 'Golden Cross (Bullish)' WHEN ma_50 < ma_200 THEN 'Death Cross (Bearish)'
               ELSE 'Neutral' END AS signal FROM s
"""

INDEX_MONTHLY_REGIME = f"""
WITH {INDEX_SERIES},
     rg AS (SELECT symbol AS index_code, {month()} AS month_start,
                   {r_ratio('(MAX(c) - MIN(c)) * 100', 'MIN(c)')} AS monthly_return FROM ix GROUP BY 1, 2)
SELECT *, CASE WHEN monthly_return > 2 THEN 'Bull Month' WHEN monthly_return < -2 THEN 'Bear Month' ELSE 'Flat Month' END
  AS market_regime FROM rg
"""

INDEX_DATE_REPAIR = """
SELECT index_code, export_format, date_text,
       CAST(CASE WHEN export_format = 'v1' AND TRY_CAST(split_part(trim(date_text), '/', 3) AS INTEGER) <= 12
                 THEN TRY_STRPTIME(trim(date_text), '%Y/%d/%m') ELSE TRY_STRPTIME(trim(date_text), '%Y/%m/%d') END AS DATE)
         AS trade_date,
       COALESCE(export_format = 'v1' AND TRY_CAST(split_part(trim(date_text), '/', 3) AS INTEGER) <= 12, FALSE) AS day_first
FROM (SELECT DISTINCT index_code, export_format, date_text FROM index_levels)
"""

# ------------------------------------------------- backtests, gaps and restatements

MISSING_SESSIONS = """
WITH s AS (SELECT trade_date, ROW_NUMBER() OVER (ORDER BY trade_date) AS i
           FROM (SELECT DISTINCT trade_date FROM daily_prices WHERE symbol = 'XMKT')),
     b AS (SELECT symbol, MIN(trade_date) AS lo, MAX(trade_date) AS hi FROM daily_prices WHERE symbol <> 'XMKT' GROUP BY 1),
     m AS (SELECT b.symbol, s.trade_date, s.i FROM b JOIN s ON s.trade_date BETWEEN lo AND hi
           ANTI JOIN daily_prices d ON d.symbol = b.symbol AND d.trade_date = s.trade_date),
     g AS (SELECT *, i - ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY i) AS run FROM m)
SELECT symbol, MIN(trade_date) AS gap_start, MAX(trade_date) AS gap_end, COUNT(*) AS missing_sessions FROM g GROUP BY symbol, run
"""

_MONTHLY_BY_DELIVERY = f"""
SELECT symbol, month_start, {r_ratio("(lc - fc) * 100", "fc")} AS ret FROM (
  SELECT symbol, {month()} AS month_start, ARG_MIN(c, trade_date) AS fc, ARG_MAX(c, trade_date) AS lc FROM (
    SELECT symbol, trade_date, CAST(close_price * 100 AS HUGEINT) AS c FROM (
      SELECT * FROM daily_prices QUALIFY ROW_NUMBER() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at {{order}}) = 1)
    WHERE close_price > 0) GROUP BY 1, 2)
"""
RESTATED_MONTHLY_RETURNS = f"""
SELECT COALESCE(f.symbol, l.symbol) AS symbol, COALESCE(f.month_start, l.month_start) AS month_start,
       f.ret AS first_return, l.ret AS current_return
FROM ({_MONTHLY_BY_DELIVERY.format(order="ASC")}) f FULL JOIN ({_MONTHLY_BY_DELIVERY.format(order="DESC")}) l
  ON f.symbol = l.symbol AND f.month_start = l.month_start
WHERE f.ret IS DISTINCT FROM l.ret
"""

TREND_FOLLOWING_BACKTEST = f"""
WITH {CURRENT}, {SERIES}, {RETURNS}, {MOVING},
     sg AS (SELECT symbol, CAST(c AS DOUBLE) / pc AS growth,
                   COALESCE(LAG({TWO_STATE}) OVER (PARTITION BY symbol ORDER BY trade_date) = 'Bullish', FALSE) AS held FROM mv)
SELECT symbol, COUNT(*) AS sessions, COUNT(*) FILTER (held) AS held_sessions,
       100 * (PRODUCT(CASE WHEN held THEN growth ELSE 1 END) - 1) AS strategy_return,
       100 * (PRODUCT(growth) - 1) AS buy_hold_return
FROM sg WHERE growth IS NOT NULL GROUP BY symbol
"""

SECTOR_MOMENTUM_BACKTEST = f"""
WITH {CURRENT}, {SERIES}, {FIRST_LAST.format(period=month())},
     j AS (SELECT co.sector, fl.period_start AS month_start, CAST((lc - fc) * 100 AS DOUBLE) / fc AS ret
           FROM fl JOIN companies co ON co.symbol = fl.symbol),
     lead AS (SELECT sector, month_start FROM j GROUP BY 1, 2
              QUALIFY RANK() OVER (PARTITION BY month_start ORDER BY ROUND(AVG(ret), 2) DESC) = 1),
     m AS (SELECT j.month_start, COUNT(*) AS holdings, AVG(ret) AS ret FROM j JOIN lead
             ON lead.sector IS NOT DISTINCT FROM j.sector AND lead.month_start + INTERVAL 1 MONTH = j.month_start GROUP BY 1)
SELECT month_start, holdings, ROUND(ret, 2) AS monthly_return,
       100 * (PRODUCT(1 + ret / 100) OVER (ORDER BY month_start) - 1) AS compounded_return
FROM m
"""

_SET_AFTER_DELETE = "ARG_MAX({f}, k) FILTER (change_kind = 'upsert' AND {f} IS NOT NULL AND (gone IS NULL OR k > gone))"
_KNOWN = ", ".join(
    f"COALESCE({_SET_AFTER_DELETE.format(f='m_' + f)}, CASE WHEN ANY_VALUE(gone) IS NULL THEN ANY_VALUE({f}) END) AS {f}"
    for f in ("sector", "market_cap", "price_earnings", "dividend_yield")
)
POINT_IN_TIME_PANEL = f"""
WITH {CURRENT}, {SERIES},
     b AS (SELECT company_id, trade_date, px.symbol, close_price, sector, market_cap, price_earnings, dividend_yield, updated_at
           FROM px JOIN companies co ON co.symbol = px.symbol WHERE updated_at < CAST(trade_date AS TIMESTAMP)),
     m AS (SELECT company_id AS cid, change_kind, sector AS m_sector, market_cap AS m_market_cap, price_earnings AS m_price_earnings,
                  dividend_yield AS m_dividend_yield, effective_at, received_at, (effective_at, received_at, update_id) AS k
           FROM (SELECT DISTINCT * FROM fundamental_updates)),
     e AS (SELECT *, MAX(CASE WHEN change_kind = 'delete' THEN k END) OVER (PARTITION BY company_id, trade_date) AS gone
           FROM b LEFT JOIN m ON cid = company_id AND effective_at > updated_at
             AND effective_at < CAST(trade_date AS TIMESTAMP) AND received_at < CAST(trade_date AS TIMESTAMP))
SELECT company_id, trade_date, symbol, close_price, {_KNOWN}
FROM e GROUP BY company_id, trade_date, symbol, close_price HAVING ANY_VALUE(gone) IS NULL OR MAX(k) > ANY_VALUE(gone)
"""

SECTOR_ROTATION_BACKTEST = f"""
WITH {CURRENT}, {SERIES}, {RETURNS},
     h AS (SELECT DISTINCT trade_date, market_signal FROM ({SECTOR_ROTATION_HISTORY})),
     nx AS (SELECT LEAD(trade_date) OVER (ORDER BY trade_date) AS trade_date, market_signal FROM h),
     r AS (SELECT p.trade_date, sector, market_cap, dividend_yield, {RET_DOUBLE} AS ret
           FROM ({POINT_IN_TIME_PANEL}) p JOIN rt ON rt.symbol = p.symbol AND rt.trade_date = p.trade_date WHERE pc IS NOT NULL),
     s AS (SELECT trade_date, sector, SUM(market_cap) AS total_sector_cap, {r_mean6('dividend_yield')} AS avg_yield,
                  COUNT(*) AS symbols, SUM(ret) AS ret_sum FROM r GROUP BY trade_date, sector),
     g AS (SELECT s.*, RANK() OVER (PARTITION BY trade_date ORDER BY CASE WHEN market_signal = 'Bullish'
                       THEN total_sector_cap ELSE avg_yield END DESC NULLS FIRST) AS rk
           FROM s JOIN nx USING (trade_date)),
     d AS (SELECT trade_date, COUNT(*) AS sectors, SUM(symbols) AS symbols, SUM(ret_sum) / SUM(symbols) AS avg_ret
           FROM g WHERE rk = 1 AND sector IS NOT NULL GROUP BY trade_date)
SELECT trade_date, sectors, symbols, ROUND(avg_ret, 4) AS avg_daily_return_pct,
       ROUND((EXP(SUM(LN(1 + avg_ret / 100)) OVER (ORDER BY trade_date)) - 1) * 100, 4) AS cumulative_return_pct
FROM d
"""

VALUATION_RETURN_STUDY = f"""
WITH {CURRENT}, {SERIES}, {FIRST_LAST.format(period=month())},
     first_day AS (SELECT symbol, MIN(trade_date) AS trade_date FROM px GROUP BY symbol, {month()}),
     l AS (SELECT p.symbol, {month("p.trade_date")} AS month_start,
                  CASE WHEN price_earnings < 15 THEN 'Undervalued' WHEN price_earnings <= 25 THEN 'Fairly Valued' ELSE 'Overvalued' END AS band
           FROM ({POINT_IN_TIME_PANEL}) p JOIN first_day d ON d.symbol = p.symbol AND d.trade_date = p.trade_date
           WHERE price_earnings IS NOT NULL)
SELECT l.month_start, band AS valuation_category, COUNT(*) AS companies, ROUND(AVG(CAST((lc - fc) * 100 AS DOUBLE) / fc), 2) AS avg_monthly_return
FROM l JOIN fl ON fl.symbol = l.symbol AND fl.period_start = l.month_start GROUP BY 1, 2
"""

SECTOR_CAP_INDEX = f"""
WITH {CURRENT}, {SERIES},
     s AS (SELECT trade_date AS day, ROW_NUMBER() OVER (ORDER BY trade_date) AS i, LAG(trade_date) OVER (ORDER BY trade_date) AS eve
           FROM px WHERE symbol = 'XMKT'),
     life AS (SELECT symbol, MIN(trade_date) AS lo, MAX(trade_date) AS hi FROM px GROUP BY symbol),
     co AS (SELECT company_id, c.symbol, sector, CAST(market_cap AS DOUBLE) / CAST(px.close_price AS DOUBLE) AS shares, lo, hi
            FROM (SELECT *, CAST(updated_at AS DATE) AS day FROM companies WHERE market_cap > 0) c
            ASOF JOIN px ON px.symbol = c.symbol AND px.trade_date <= c.day JOIN life ON life.symbol = c.symbol),
     mb AS (SELECT * FROM co JOIN s ON lo <= eve AND hi >= day),
     v AS (SELECT mb.*, px.close_price AS now FROM mb ASOF JOIN px ON px.symbol = mb.symbol AND px.trade_date <= mb.day),
     w AS (SELECT v.*, px.close_price AS before FROM v ASOF JOIN px ON px.symbol = v.symbol AND px.trade_date <= v.eve),
     g AS (SELECT sector, i, COUNT(*) AS members, SUM(shares * now) / SUM(shares * before) AS growth FROM w GROUP BY 1, 2),
     st AS (SELECT sector, MIN(i) - 1 AS start FROM g GROUP BY 1)
SELECT st.sector, day AS trade_date, COALESCE(members, 0) AS members,
       100 * PRODUCT(COALESCE(growth, 1)) OVER (PARTITION BY st.sector ORDER BY s.i) AS index_level
FROM st JOIN s ON s.i >= start LEFT JOIN g ON g.sector IS NOT DISTINCT FROM st.sector AND g.i = s.i
"""
