"""DuckDB queries for the risk, return and distribution metrics."""

from barwright.operators.risk import (
    RATIO_METRICS,
    RETURN_METRICS,
    TECHNICAL_METRICS,
    WIN_LOSS_METRICS,
)
from barwright.plans.common_sql import (
    BARS,
    SECTORS,
    SERIES_WINDOW,
    CUMULATIVE_WINDOW,
    change,
    deviation,
    expand_template,
    finite_or_null,
    signal,
)

_RETURNS = f"{BARS}, returns AS (SELECT symbol, date, r FROM bars WHERE r IS NOT NULL)"

METRICS_CTES = f"""
scaled AS (
    SELECT *, r / CASE WHEN avg(abs(r)) OVER (PARTITION BY symbol) > 0.1 THEN 100 ELSE 1 END AS f,
        count(r) OVER ({SERIES_WINDOW} DESC) AS return_recency, {change('close', f'max(close) OVER {CUMULATIVE_WINDOW}')} AS drawdown
    FROM bars),
metrics AS (
    SELECT symbol, arg_max(close, date) AS last_close, arg_max(volume, date) AS last_volume,
        avg(close) FILTER (recency <= 7) AS sma_7, avg(close) FILTER (recency <= 20) AS sma_20,
        list_reduce(list(close::DOUBLE ORDER BY date), lambda e, x: x * 2 / 11 + e * 9 / 11) AS ema_10,
        {signal('last_close', 'sum(close) FILTER (recency <= 20)')} AS market_position,
        CASE WHEN count(f) < 20 THEN 0
            ELSE 100 * sqrt(252) * stddev_samp(f) FILTER (return_recency <= 20) END AS volatility_20d,
        min(date) AS start_date, max(date) AS end_date, count(*) AS total_days,
        {change('last_close', 'arg_min(close, date)')} AS total_return,
        CASE WHEN bool_or(year(date) = 2026)
             THEN {change('last_close', 'arg_min(close, date) FILTER (year(date) = 2026)')}
                 ELSE 0 END AS ytd_return_pct,
        {finite_or_null('100 * (pow(1 + avg(f), 252) - 1)')} AS annualized_return,
        100 * sqrt(252) * {deviation('f')} AS annualized_volatility,
        sqrt(252) * (avg(f) - 0.02 / 252) / nullif({deviation('f')}, 0) AS sharpe_ratio,
        sqrt(252) * avg(f) / sqrt(avg(f * f) FILTER (f < 0)) AS sortino_ratio,
        {finite_or_null('(pow(1 + total_return / 100, 252 / nullif(count(f), 0)) - 1) / nullif(abs(min(drawdown)) / 100, 0)')}
            AS calmar_ratio,
        min(drawdown) AS max_drawdown,
        count(*) FILTER (r > 0) AS positive_days, count(*) FILTER (r < 0) AS negative_days,
        100 * positive_days / nullif(count(r), 0) AS win_rate,
        coalesce(avg(r) FILTER (r > 0), 0) AS avg_win, coalesce(avg(r) FILTER (r < 0), 0) AS avg_loss,
        coalesce(sum(r) FILTER (r > 0), 0) / abs(sum(r) FILTER (r < 0)) AS profit_factor,
        max(r) AS best_day, first(date ORDER BY r DESC, date) FILTER (r IS NOT NULL) AS best_day_date,
        min(r) AS worst_day, first(date ORDER BY r, date) FILTER (r IS NOT NULL) AS worst_day_date
    FROM scaled GROUP BY symbol HAVING count(*) >= 30)"""

METRICS = f"{BARS}, {METRICS_CTES}"

SYMBOL_METRICS = f"WITH {METRICS} SELECT * FROM metrics"
TECHNICAL_SNAPSHOT = f"WITH {METRICS} SELECT symbol, {expand_template('#', TECHNICAL_METRICS)} FROM metrics"
RETURN_SUMMARY = (
    f"WITH {METRICS} SELECT symbol, {expand_template('#', RETURN_METRICS)} FROM metrics"
)
RISK_RATIOS = (
    f"WITH {METRICS} SELECT symbol, {expand_template('#', RATIO_METRICS)} FROM metrics"
)
WIN_LOSS_STATS = f"WITH {METRICS} SELECT symbol, {expand_template('#', WIN_LOSS_METRICS)} FROM metrics"

HISTORY_GATE = f"""WITH {BARS}
SELECT symbol, count(date) AS total_days, count(r) AS valid_returns,
    CASE WHEN total_days < 30 THEN 'Insufficient data' ELSE 'OK' END AS status, avg(abs(r)) AS mean_abs_return,
    CASE WHEN mean_abs_return > 0.1 THEN 'percent' WHEN mean_abs_return <= 0.1 THEN 'fraction' END AS assumed_unit
FROM stocks LEFT JOIN bars USING (symbol) GROUP BY symbol"""

NORMALIZE_RETURNS = f"""WITH {METRICS}
SELECT symbol, date, r AS daily_return, f AS normalized_return FROM scaled WHERE r IS NOT NULL"""

ALIGN_WITH_MARKET = f"""WITH {_RETURNS}
SELECT own.symbol, date, own.r AS daily_return, market.r AS market_return
FROM returns own JOIN returns market USING (date) WHERE market.symbol = 'MKT.IDX'
"""

MAX_DRAWDOWN = f"""WITH {BARS},
falls AS (SELECT *, {change('close', 'peak')} AS drawdown FROM (SELECT *, max(close) OVER {CUMULATIVE_WINDOW} AS peak FROM bars)),
troughs AS (
    SELECT * FROM falls WHERE drawdown IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown, date) = 1)
SELECT symbol, t.drawdown AS max_drawdown, t.date AS max_drawdown_date,
    min(f.date) FILTER (f.date > t.date AND f.close >= t.peak) AS recovery_date,
    (coalesce(recovery_date, max(f.date)) - t.date)::INTEGER AS drawdown_duration_days,
    arg_max_null(f.drawdown, f.date) AS current_drawdown
FROM falls f LEFT JOIN troughs t USING (symbol) GROUP BY symbol, t.drawdown, t.date"""

BETA_ALPHA = f"""WITH {BARS},
paired AS (
    SELECT own.symbol, own.r / 100 AS s, market.r / 100 AS m
    FROM bars own JOIN bars market ON market.symbol = 'MKT.IDX' AND market.date = own.date
    WHERE own.r IS NOT NULL AND market.r IS NOT NULL)
SELECT symbol, count(s) AS paired_days,
    CASE WHEN paired_days >= 30 AND min(m) < max(m) THEN covar_samp(s, m) / var_samp(m) END AS beta,
    252 * (avg(s) - 0.02 / 252 - beta * (avg(m) - 0.02 / 252)) AS alpha
FROM (SELECT DISTINCT symbol FROM bars) LEFT JOIN paired USING (symbol) GROUP BY symbol"""

VALUE_AT_RISK = f"""WITH {_RETURNS},
limits AS (
    SELECT symbol, unnest([95, 99]) AS confidence_pct, count(*) AS observations,
        unnest(quantile_cont(r, [0.05, 0.01])) AS var
    FROM returns GROUP BY symbol)
SELECT limits.*, avg(r) FILTER (r <= var + 1e-12) AS cvar FROM limits JOIN returns USING (symbol) GROUP BY ALL"""

VAR_BACKTEST = f"""WITH {_RETURNS},
tested AS (
    SELECT *, quantile_cont(r, 0.05) OVER w AS var FROM returns
    WINDOW w AS ({SERIES_WINDOW} ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) QUALIFY count(*) OVER w = 100)
SELECT symbol, count(*) AS tested_days, count(*) FILTER (var - r > 1e-9) AS breaches,
    100 * breaches / tested_days AS breach_rate, max(date) FILTER (var - r > 1e-9) AS last_breach_date,
    arg_max(var, date) AS latest_var
FROM tested GROUP BY symbol"""

POOLED_RETURNS = f"""WITH {_RETURNS}, {SECTORS}
SELECT sector, year(date) AS year, list(r ORDER BY r) AS returns FROM returns
JOIN sectors USING (symbol) GROUP BY ALL"""

RETURN_MOMENTS = f"""WITH {_RETURNS},
spreads AS (SELECT symbol, count(*) AS n, avg(r) AS m, {deviation('r')} AS s FROM returns GROUP BY symbol)
SELECT symbol, n AS observations, m AS mean_return, s AS std_return, m - s AS lower_band, m + s AS upper_band,
    CASE WHEN n >= 3 THEN n / ((n - 1) * (n - 2)) * sum(z ** 3) END AS skewness,
    CASE WHEN n >= 4 THEN (n * (n + 1) / (n - 1) * sum(z ** 4) - 3 * (n - 1) ** 2) / ((n - 2) * (n - 3)) END AS kurtosis
FROM (SELECT *, (r - m) / nullif(s, 0) AS z FROM returns JOIN spreads USING (symbol)) GROUP BY symbol, n, m, s"""

RETURN_HISTOGRAM = f"""WITH {_RETURNS},
bins AS (
    SELECT symbol, unnest(range(1, 51))::INTEGER AS bin, min(r) AS low, (max(r) - min(r)) / 50 AS width
    FROM returns GROUP BY symbol HAVING min(r) < max(r))
SELECT symbol, bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high,
    count(*) FILTER (r >= low + (bin - 1 - 1e-9) * width AND (r < low + (bin - 1e-9) * width OR bin = 50)) AS frequency
FROM bins JOIN returns USING (symbol) GROUP BY ALL"""

RETURN_DENSITY = f"""WITH {_RETURNS},
grid AS (
    SELECT symbol, point_no, low + (high - low) * point_no / 199 AS return_pct, h
    FROM (
        SELECT symbol, unnest(range(200))::INTEGER AS point_no, min(r) AS low, max(r) AS high,
            stddev_samp(r) * pow(count(*), -0.2) AS h
        FROM returns GROUP BY symbol HAVING min(r) < max(r)))
SELECT symbol, point_no, return_pct, avg(exp(-0.5 * pow((return_pct - r) / h, 2)) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN returns USING (symbol) GROUP BY ALL"""
