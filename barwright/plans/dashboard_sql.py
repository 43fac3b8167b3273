"""DuckDB reference queries for the dashboard tables."""

from barwright.plans.common_sql import (
    INDICATED,
    SERIES_WINDOW,
    STORED,
    change,
    deviation,
    format_fixed_point,
    pearson,
)
from barwright.plans.risk_sql import METRICS_CTES
from barwright.plans.watchlists_sql import REPORT_CTES

_REQUESTED_SYMBOLS = """
selected AS (
    SELECT DISTINCT request_id, unnest(symbols) AS symbol, coalesce(start_date, requested_at::DATE - 180) AS first_day,
        coalesce(end_date, requested_at::DATE) AS last_day
    FROM dashboard_requests)"""

_REQUESTED_BARS = f"""{INDICATED}, {_REQUESTED_SYMBOLS},
served AS (
    SELECT * REPLACE ({change('close', 'lag(close) OVER (PARTITION BY request_id, symbol ORDER BY date)')} AS r)
    FROM selected JOIN indicated USING (symbol) WHERE date BETWEEN first_day AND last_day)"""

LOAD_PRICES = f"WITH {_REQUESTED_BARS} SELECT request_id, symbol, date, open, high, low, close, volume FROM served"

REQUEST_INDICATORS = f"""WITH {_REQUESTED_BARS}
SELECT request_id, symbol, date, open, high, low, close, volume, sma_20, sma_50, rsi, daily_return FROM served"""

# To reuse the metrics and report CTEs, treat each (request, symbol) pair as a symbol and each request as a watchlist.
RANGE_ANALYSIS = f"""WITH {STORED}, {_REQUESTED_SYMBOLS},
bars AS (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) AS n, row_number() OVER ({SERIES_WINDOW} DESC) AS recency
    FROM (
        SELECT request_id, s.symbol AS name, request_id || ' ' || s.symbol AS symbol, date, close, volume, r
        FROM selected s
        JOIN (SELECT *, {change('close', f'lag(close) OVER ({SERIES_WINDOW})')} AS r FROM stored) USING (symbol)
        WHERE date BETWEEN first_day AND last_day)),
members AS (SELECT request_id AS watchlist_id, symbol FROM bars GROUP BY ALL),
{METRICS_CTES}, {REPORT_CTES}
SELECT request_id, m.* REPLACE (name AS symbol, length AS total_days),
    trading_days, avg_correlation, portfolio_volatility, portfolio_sharpe, portfolio_max_drawdown
FROM (SELECT request_id, name, symbol, count(*) AS length FROM bars GROUP BY ALL) cut
LEFT JOIN metrics m ON m.symbol = cut.symbol JOIN report ON watchlist_id = request_id"""

CLOSE_CORRELATION = f"""WITH {_REQUESTED_BARS},
members AS (SELECT DISTINCT request_id, symbol FROM served),
pair_days AS (
    SELECT request_id, a.symbol AS symbol_a, b.symbol AS symbol_b, a.r AS x, b.r AS y
    FROM served a JOIN served b USING (request_id, date) WHERE a.r IS NOT NULL AND b.r IS NOT NULL)
SELECT request_id, symbol_a, symbol_b, count(x) AS shared_days, {pearson('x', 'y')} AS correlation
FROM (SELECT request_id, a.symbol AS symbol_a, b.symbol AS symbol_b FROM members a JOIN members b USING (request_id))
LEFT JOIN pair_days USING (request_id, symbol_a, symbol_b)
GROUP BY ALL"""

DASHBOARD_REFRESH = f"""WITH {_REQUESTED_BARS}
SELECT request_id, symbol, arg_max(close, date) AS current_price,
    {change('current_price', 'arg_min(close, date)')} AS total_return, avg(r) AS avg_daily_return,
    {deviation('r')} AS volatility, sqrt(252) * avg_daily_return / nullif(volatility, 0) AS sharpe_ratio,
    arg_max_null(rsi, date) AS rsi, arg_max(volume, date) AS volume
FROM served GROUP BY request_id, symbol HAVING count(*) >= 2"""

PERFORMANCE_TABLE = f"""
SELECT request_id, symbol, '$' || {format_fixed_point('current_price')} AS current_price,
    coalesce({format_fixed_point('total_return')} || '%', 'N/A') AS total_return,
    coalesce({format_fixed_point('avg_daily_return', 3)}, 'N/A') AS avg_daily_return,
    coalesce({format_fixed_point('volatility')} || '%', 'N/A') AS volatility,
    coalesce({format_fixed_point('sharpe_ratio')}, 'N/A') AS sharpe_ratio,
    coalesce({format_fixed_point('rsi', 1)}, 'N/A') AS rsi, format('{{:,}}', volume) AS volume
FROM ({DASHBOARD_REFRESH})"""

REFUSED_REQUESTS = f"""WITH {_REQUESTED_BARS}
SELECT request_id,
    CASE WHEN coalesce(list_count(symbols), 0) = 0 THEN 'no symbols'
         WHEN coalesce(start_date, requested_at::DATE - 180) > coalesce(end_date, requested_at::DATE)
             THEN 'start after end'
         ELSE 'no data' END AS reason
FROM dashboard_requests ANTI JOIN served USING (request_id)"""
