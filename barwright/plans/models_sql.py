"""DuckDB queries for the market-wide portfolio and the model training data."""

from barwright.plans.common_sql import (
    BARS,
    INDICATED,
    SECTORS,
    SERIES_WINDOW,
    CUMULATIVE_WINDOW,
    change,
    deviation,
    strict,
)

_PANEL = f"""{BARS},
panel AS (
    SELECT symbol, date, r FROM bars WHERE date IN (SELECT DISTINCT date FROM daily_prices ORDER BY date DESC LIMIT 60)
    WINDOW w AS (PARTITION BY symbol) QUALIFY count(r) OVER w = 60 AND min(r) OVER w < max(r) OVER w)"""

PANEL_RETURNS = f"WITH {_PANEL} SELECT * FROM panel"

MARKET_WIDE_PORTFOLIO = f"""WITH {_PANEL}, {SECTORS},
grouped AS (SELECT unnest([sector, 'all']) AS sector, panel.* FROM panel JOIN sectors USING (symbol)),
pairs AS (
    SELECT sector, corr(a.r, b.r) AS correlation FROM grouped a JOIN grouped b USING (sector, date)
    WHERE a.symbol < b.symbol GROUP BY sector, a.symbol, b.symbol),
days AS (SELECT sector, count(*) AS members, avg(r) / 100 AS p FROM grouped GROUP BY sector, date)
SELECT sector, members, (SELECT avg(correlation) FROM pairs WHERE pairs.sector = days.sector) AS avg_correlation,
    100 * sqrt(252) * {deviation('p')} AS portfolio_volatility,
    sqrt(252) * (avg(p) - 0.02 / 252) / nullif({deviation('p')}, 0) AS portfolio_sharpe
FROM days GROUP BY sector, members"""

RISK_PROFILES = f"""WITH {BARS}
SELECT symbol, sqrt(252) * stddev_samp(r) AS volatility, min(drawdown) AS max_drawdown,
    100 * count(*) FILTER (r > 0) / count(r) AS win_rate
FROM (SELECT *, {change('close', f'max(close) OVER {CUMULATIVE_WINDOW}')} AS drawdown FROM bars)
GROUP BY symbol HAVING count(*) >= 30 AND count(r) >= 2"""

VOLATILITY_EXAMPLES = f"""WITH {BARS}
SELECT symbol, date, recency, sqrt(252) * {strict('stddev_samp', 'r', 20)} AS vol_20,
    sqrt(252) * {strict('stddev_samp', 'r', 60)} AS vol_60,
    CASE WHEN count(r) OVER ahead = 20 THEN sqrt(252) * stddev_samp(r) OVER ahead END AS target
FROM bars WINDOW ahead AS ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)"""

DIRECTION_EXAMPLES = f"""WITH {INDICATED}
SELECT symbol, date, sign(move) AS move, rsi, lead(close) OVER ({SERIES_WINDOW}) > close AS went_up,
    lead(date) OVER ({SERIES_WINDOW}) AS next_date
FROM indicated QUALIFY rsi IS NOT NULL"""
