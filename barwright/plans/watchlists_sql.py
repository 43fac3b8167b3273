"""DuckDB queries for the watchlist analytics."""

from barwright.plans.common_sql import BARS, deviation, format_fixed_point, pearson
from barwright.plans.risk_sql import METRICS

_MEMBERS = """
members AS (SELECT DISTINCT watchlist_id, symbol FROM watchlists WHERE symbol IN (SELECT symbol FROM bars))"""

_MATRIX_CTES = f"""
grid AS (
    SELECT * FROM (SELECT DISTINCT watchlist_id, date FROM members JOIN bars USING (symbol))
    JOIN members USING (watchlist_id)),
matrix AS (
    SELECT watchlist_id, grid.date, grid.symbol, r AS daily_return, known.date AS return_date
    FROM grid ASOF LEFT JOIN (SELECT * FROM bars WHERE r IS NOT NULL) known
        ON known.symbol = grid.symbol AND known.date <= grid.date
    QUALIFY bool_and(r IS NOT NULL) OVER (PARTITION BY watchlist_id, grid.date)),
pair_days AS (
    SELECT watchlist_id, date, a.symbol AS symbol_a, b.symbol AS symbol_b, a.daily_return AS x, b.daily_return AS y
    FROM matrix a JOIN matrix b USING (watchlist_id, date)),
correlations AS (
    SELECT watchlist_id, symbol_a, symbol_b, {pearson('x', 'y')} AS correlation
    FROM (SELECT watchlist_id, a.symbol AS symbol_a, b.symbol AS symbol_b FROM members a
        JOIN members b USING (watchlist_id))
    LEFT JOIN pair_days USING (watchlist_id, symbol_a, symbol_b)
    GROUP BY ALL),
portfolio AS (
    SELECT *, 100 * product(1 + portfolio_return) OVER (PARTITION BY watchlist_id ORDER BY date) AS portfolio_index
    FROM (
        SELECT watchlist_id, date, avg(daily_return) / CASE
            WHEN avg(avg(abs(daily_return))) OVER (PARTITION BY watchlist_id) > 0.1 THEN 100
                ELSE 1 END AS portfolio_return
        FROM matrix GROUP BY watchlist_id, date))"""

REPORT_CTES = f"""{_MATRIX_CTES},
coverage AS (
    SELECT watchlist_id, string_agg(DISTINCT symbol, ',' ORDER BY symbol) AS symbols, min(date) AS start_date,
        max(date) AS end_date, count(*) FILTER (n = 30) AS stocks_analyzed
    FROM members JOIN bars USING (symbol) GROUP BY watchlist_id),
mean_correlations AS (
    SELECT watchlist_id, CASE WHEN count(correlation) = count(*) THEN avg(correlation) END AS mean_correlation
    FROM correlations WHERE symbol_a < symbol_b GROUP BY watchlist_id),
risks AS (
    SELECT watchlist_id, count(*) AS days, avg(portfolio_return) AS mean, {deviation('portfolio_return')} AS std,
        min(100 * (portfolio_index - peak) / nullif(peak, 0)) AS portfolio_max_drawdown
    FROM (SELECT *, max(portfolio_index) OVER (PARTITION BY watchlist_id ORDER BY date) AS peak FROM portfolio)
    GROUP BY watchlist_id),
report AS (
    SELECT coverage.*, coalesce(days, 0) AS trading_days,
        CASE WHEN days IS NULL THEN 0 ELSE mean_correlation END AS avg_correlation,
        100 * sqrt(252) * std AS portfolio_volatility,
        sqrt(252) * (mean - 0.02 / 252) / nullif(std, 0) AS portfolio_sharpe, portfolio_max_drawdown
    FROM coverage LEFT JOIN mean_correlations USING (watchlist_id) LEFT JOIN risks USING (watchlist_id))"""

_MATRIX = f"{BARS}, {_MEMBERS}, {_MATRIX_CTES}"
_REPORT = f"{BARS}, {_MEMBERS}, {REPORT_CTES}"

RETURNS_MATRIX = f"WITH {_MATRIX} SELECT * FROM matrix"

CORRELATION_MATRIX = f"WITH {_MATRIX} SELECT * FROM correlations"

ROLLING_CORRELATION = f"""WITH {_MATRIX}
SELECT watchlist_id, symbol_a, symbol_b, date, {pearson('x', 'y', 'OVER w')} AS correlation
FROM pair_days WHERE symbol_a < symbol_b
WINDOW w AS (PARTITION BY watchlist_id, symbol_a, symbol_b ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER w = 60 AND correlation IS NOT NULL"""

PORTFOLIO_SERIES = f"WITH {_MATRIX} SELECT * FROM portfolio"

ANALYSIS_REPORT = f"WITH {_REPORT} SELECT * EXCLUDE (stocks_analyzed) FROM report"

PORTFOLIO_SUMMARY = f"""WITH {_REPORT}
SELECT watchlist_id,
    unnest(['Stocks Analyzed', 'Data Range', 'Sharpe Ratio', 'Volatility (Annual)', 'Avg Symbol Correlation'])
        AS metric,
    unnest([stocks_analyzed::VARCHAR, start_date || ' to ' || end_date, {format_fixed_point('portfolio_sharpe')},
            {format_fixed_point('portfolio_volatility')} || '%', {format_fixed_point('avg_correlation', 3)}]) AS value
FROM report"""

MARKET_SUMMARY = f"""WITH {METRICS}, {_MEMBERS}
SELECT watchlist_id, symbol, '$' || {format_fixed_point('last_close')} AS price, market_position AS signal,
    {format_fixed_point('coalesce(ytd_return_pct, 0)')} || '%' AS ytd_return,
        {format_fixed_point('volatility_20d')} || '%' AS volatility
FROM members JOIN metrics USING (symbol)"""

CORRELATION_CLUSTERS = f"""WITH RECURSIVE {BARS}, {_MEMBERS},
links AS (
    SELECT one, other
    FROM (SELECT DISTINCT a.symbol AS one, b.symbol AS other FROM members a JOIN members b USING (watchlist_id))
    JOIN bars a ON a.symbol = one JOIN bars b ON b.symbol = other AND b.date = a.date
    WHERE one <> other AND a.r IS NOT NULL AND b.r IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 30 AND {pearson('a.r', 'b.r')} >= 0.7),
reached AS (
    SELECT symbol, symbol AS target FROM members
    UNION
    SELECT symbol, other FROM reached JOIN links ON one = target)
SELECT symbol, min(target) AS cluster_symbol, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE one = symbol) AS links
FROM reached GROUP BY symbol"""

RISK_ATTRIBUTION = f"""WITH {BARS}, {_MEMBERS}, {_MATRIX_CTES},
days AS (
    SELECT *, quantile_cont(p, 0.05) OVER (PARTITION BY watchlist_id) AS portfolio_var
    FROM (SELECT watchlist_id, date, count(*) AS n, avg(daily_return ORDER BY symbol) AS p FROM matrix GROUP BY ALL))
SELECT watchlist_id, symbol, sqrt(252) * {deviation('p')} AS portfolio_volatility, portfolio_var,
    count(*) FILTER (in_tail) AS tail_days, avg(p) FILTER (in_tail) AS portfolio_cvar,
    coalesce(252 * covar_samp(daily_return, p) / n / nullif(portfolio_volatility, 0), 0) AS volatility_contribution,
    avg(daily_return) FILTER (in_tail) / n AS cvar_contribution
FROM matrix JOIN (SELECT *, p <= portfolio_var + 1e-9 AS in_tail FROM days) USING (watchlist_id, date)
GROUP BY watchlist_id, symbol, n, portfolio_var HAVING count(*) >= 30"""
