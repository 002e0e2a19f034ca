"""Reference SQL for the reports of ``discovery_reports``, in DuckDB dialect.

Each constant states plainly, by comparing rows with rows, what a report finds by a
method that avoids doing so. The tests compare both.
"""

from marketlens.plans.reference_sql import CURRENT, RET_DOUBLE, RETURNS, SERIES

CLOSEST_SECTOR_PEERS = f"""
WITH {CURRENT}, {SERIES}, {RETURNS},
     r AS (SELECT symbol, trade_date, {RET_DOUBLE} AS x FROM rt WHERE pc IS NOT NULL),
     m AS (SELECT DISTINCT sector, symbol FROM companies),
     p AS (SELECT a.sector, a.symbol, b.symbol AS peer_symbol, COUNT(*) AS pairs,
                  CASE WHEN MIN(x.x) < MAX(x.x) AND MIN(y.x) < MAX(y.x) THEN ROUND(CORR(x.x, y.x), 6) END AS correlation
           FROM m a JOIN m b ON a.sector IS NOT DISTINCT FROM b.sector AND a.symbol <> b.symbol
                JOIN r x ON x.symbol = a.symbol JOIN r y ON y.symbol = b.symbol AND y.trade_date = x.trade_date
           GROUP BY ALL HAVING COUNT(*) >= 200)
SELECT sector, symbol, ROW_NUMBER() OVER (PARTITION BY sector, symbol ORDER BY correlation DESC, peer_symbol) AS peer_rank,
       peer_symbol, pairs, correlation
FROM p WHERE correlation IS NOT NULL QUALIFY peer_rank <= 10
"""

UNDOMINATED_COMPANIES = """
WITH c AS (SELECT company_id, symbol, name, sector, market_cap, price_earnings AS pe, dividend_yield AS dy FROM companies
           WHERE price_earnings IS NOT NULL AND dividend_yield IS NOT NULL AND market_cap IS NOT NULL)
SELECT company_id, symbol, name, sector, market_cap, pe AS price_earnings, dy AS dividend_yield FROM c
WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o.sector IS NOT DISTINCT FROM c.sector
                  AND o.pe <= c.pe AND o.dy >= c.dy AND o.market_cap >= c.market_cap
                  AND (o.pe, o.dy, o.market_cap) <> (c.pe, c.dy, c.market_cap))
"""

ISSUER_NAME_MATCHES = r"""
WITH p AS (SELECT company_id, name, TRIM(REGEXP_REPLACE(REGEXP_REPLACE(LOWER(name), '[^\p{L}\p{Nd}\s]', '', 'g'), '\s+', ' ', 'g')) AS plain FROM companies),
     c AS (SELECT company_id, name, REGEXP_REPLACE(plain, '( (corp|inc|ltd|plc))+$', '') AS core FROM p WHERE plain <> ''),
     d AS (SELECT a.company_id, b.company_id AS other_company_id, a.name, b.name AS other_name, a.core AS core, b.core AS other
           FROM c a JOIN c b ON a.company_id < b.company_id AND ABS(LENGTH(a.core) - LENGTH(b.core)) * 10 <= GREATEST(LENGTH(a.core), LENGTH(b.core)))
SELECT company_id, other_company_id, name, other_name,
       CASE WHEN core = other THEN 0 ELSE LEVENSHTEIN(core, other) END AS distance
FROM d WHERE CASE WHEN core = other THEN 0 ELSE LEVENSHTEIN(core, other) END * 10 <= GREATEST(LENGTH(core), LENGTH(other))
"""

LAST_HIGHER_CLOSE = f"""
WITH {CURRENT}, {SERIES},
     s AS (SELECT symbol, trade_date, close_price, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY trade_date) AS n FROM px),
     h AS (SELECT a.symbol, a.n, MAX(b.n) AS at FROM s a JOIN s b ON a.symbol = b.symbol AND b.n < a.n AND b.close_price > a.close_price GROUP BY ALL)
SELECT s.symbol, s.trade_date, s.close_price, o.trade_date AS higher_date, o.close_price AS higher_close, s.n - h.at AS sessions_since
FROM s LEFT JOIN h ON s.symbol = h.symbol AND s.n = h.n LEFT JOIN s o ON o.symbol = h.symbol AND o.n = h.at
"""

# An average is carried through the list of a symbol's closes, one close after another.
EXPONENTIAL_TREND = f"""
WITH RECURSIVE {CURRENT}, {SERIES},
     s AS (SELECT symbol, trade_date, close_price, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY trade_date) AS n FROM px),
     e AS (SELECT symbol, trade_date, close_price, n, CAST(close_price AS DOUBLE) AS f, CAST(close_price AS DOUBLE) AS l FROM s WHERE n = 1
           UNION ALL
           SELECT s.symbol, s.trade_date, s.close_price, s.n, f + 2.0 / 51 * (CAST(s.close_price AS DOUBLE) - f), l + 2.0 / 201 * (CAST(s.close_price AS DOUBLE) - l)
           FROM e JOIN s ON s.symbol = e.symbol AND s.n = e.n + 1),
     r AS (SELECT *, ROUND(f, 2) AS ema_50, ROUND(l, 2) AS ema_200 FROM e),
     g AS (SELECT *, CASE WHEN ema_50 > ema_200 THEN 'Bullish' WHEN ema_50 < ema_200 THEN 'Bearish' ELSE 'Neutral' END AS signal FROM r)
SELECT symbol, trade_date, close_price, ema_50, ema_200, signal,
       COALESCE(signal <> LAG(signal) OVER (PARTITION BY symbol ORDER BY trade_date), FALSE) AS is_cross
FROM g
"""

PRINTS = "p AS (SELECT DISTINCT print_id, symbol, trade_ts, price, size FROM trade_prints WHERE NOT is_cancel)"

VOLUME_BARS = f"""
WITH {PRINTS},
     l AS (SELECT *, CAST(SUM(size) OVER (PARTITION BY symbol ORDER BY trade_ts, print_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS e FROM p WHERE size > 0),
     b AS (SELECT *, e - size AS s, UNNEST(GENERATE_SERIES((e - size) // 10000, (e - 1) // 10000)) AS bar FROM l)
SELECT symbol, bar + 1 AS bar_number, MIN(trade_ts) AS bar_start, MAX(trade_ts) AS bar_end,
       ARG_MIN(price, s) AS open_price, MAX(price) AS high_price, MIN(price) AS low_price, ARG_MAX(price, s) AS close_price,
       CAST(SUM(LEAST(e, (bar + 1) * 10000) - GREATEST(s, bar * 10000)) AS BIGINT) AS volume
FROM b GROUP BY symbol, bar
"""

PRINT_BURSTS = f"""
WITH {PRINTS},
     g AS (SELECT *, COALESCE(trade_ts - LAG(trade_ts) OVER w >= INTERVAL 60 SECONDS, TRUE) AS new FROM p WINDOW w AS (PARTITION BY symbol ORDER BY trade_ts, print_id)),
     b AS (SELECT *, SUM(CAST(new AS INT)) OVER (PARTITION BY symbol ORDER BY trade_ts, print_id ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT symbol, MIN(trade_ts) AS burst_start, MAX(trade_ts) AS burst_end, COUNT(*) AS prints, CAST(SUM(size) AS BIGINT) AS volume,
       ARG_MIN(price, (trade_ts, print_id)) AS first_price, ARG_MAX(price, (trade_ts, print_id)) AS last_price
FROM b GROUP BY symbol, burst HAVING COUNT(*) > 1
"""

# Exact counts; the report's are approximate.
ACTIVE_SYMBOLS_30D = """
WITH p AS (SELECT DISTINCT CAST(trade_ts AS DATE) AS trade_date, symbol FROM trade_prints WHERE NOT is_cancel),
     d AS (SELECT trade_date, ROW_NUMBER() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM p))
SELECT a.trade_date, COUNT(DISTINCT b.n) AS sessions, COUNT(DISTINCT p.symbol) AS symbols
FROM d a JOIN d b ON b.n BETWEEN a.n - 29 AND a.n JOIN p ON p.trade_date = b.trade_date GROUP BY a.trade_date
"""

LATE_PRINT_ALERTS = """
WITH p AS (SELECT DISTINCT print_id, symbol, CAST(trade_ts AS DATE) AS trade_date, price, size, reported_ts FROM trade_prints WHERE NOT is_cancel),
     r AS (SELECT symbol, trade_date, MIN(price) AS low, MAX(price) AS high FROM p WHERE reported_ts < trade_date + INTERVAL 1 DAY GROUP BY ALL)
SELECT print_id, symbol, trade_date, price, size, reported_ts, low AS published_low, high AS published_high,
       COALESCE(price < low OR price > high, TRUE) AS breaks_range
FROM p LEFT JOIN r USING (symbol, trade_date) WHERE reported_ts >= trade_date + INTERVAL 1 DAY
"""
