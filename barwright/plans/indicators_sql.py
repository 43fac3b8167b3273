"""DuckDB queries for the indicator series and chart datasets."""

from barwright.plans.common_sql import (
    BARS,
    INDICATED,
    SERIES_WINDOW,
    CUMULATIVE_WINDOW,
    change,
    expand_template,
    ema,
    strict,
)

PERIOD_RETURNS = f"""WITH {BARS}
SELECT symbol, date, r AS daily_return,
    100 * ln(CASE WHEN close / nullif(prev, 0) > 0 THEN close / prev END) AS log_return,
    CASE WHEN r IS NOT NULL THEN product(1 + r / 100) OVER {CUMULATIVE_WINDOW} - 1 END AS cumulative_return,
    {expand_template(change('close', f'lag(close, #) OVER ({SERIES_WINDOW})') + ' AS return_#d', (5, 20, 252))}
FROM bars"""

ROLLING_VOLATILITY = f"""WITH {BARS}
SELECT symbol, date, {strict('stddev_samp', 'r', 20)} AS volatility, volatility * sqrt(252) AS volatility_annualized,
    {strict('avg', 'true_range', 14)} AS atr
FROM (SELECT *, CASE WHEN n > 1 THEN greatest(high - low, abs(high - prev), abs(low - prev)) END AS true_range
    FROM bars)"""

MOVING_AVERAGES = f"""WITH {INDICATED}
SELECT symbol, date, close, sma_20, sma_50, {strict('avg', 'close', 200)} AS sma_200, market_position FROM indicated"""

EMA_MACD = f"""WITH {BARS},
averages AS (SELECT symbol, date, {ema('close', 12)} AS ema_12, {ema('close', 26)} AS ema_26 FROM bars),
signals AS (SELECT *, {ema('macd', 9)} AS macd_signal FROM (SELECT *, ema_12 - ema_26 AS macd FROM averages))
SELECT *, macd - macd_signal AS macd_histogram FROM signals"""

RSI_ZONES = f"""WITH {INDICATED}
SELECT symbol, date, rsi,
    CASE WHEN rsi >= 70 THEN 'overbought' WHEN rsi <= 30 THEN 'oversold' WHEN rsi IS NOT NULL THEN 'neutral' END AS zone
FROM indicated"""

SUPPORT_RESISTANCE = f"""WITH {BARS}
SELECT symbol, date,
    ({strict('max', 'high', 20)})::DOUBLE AS rolling_high, ({strict('min', 'low', 20)})::DOUBLE AS rolling_low,
    p AS "pivot", 2 * p - low AS r1, 2 * p - high AS s1, p + (high - low) AS r2, p - (high - low) AS s2
FROM (SELECT *, (high + low + close) / 3 AS p FROM bars)"""

DRAWDOWN_SERIES = f"""WITH {BARS}
SELECT *, {change('close', 'running_peak')} AS drawdown
FROM (SELECT symbol, date, close, max(close) OVER {CUMULATIVE_WINDOW} AS running_peak FROM bars)"""

LAST_N_BARS = f"""WITH {BARS}
SELECT symbol, date, open, high, low, close, volume, recency::INTEGER AS recency FROM bars WHERE recency <= 90"""

CHART_DATASETS = f"""WITH {INDICATED},
charted AS (
    SELECT * REPLACE ({change('close', f'lag(close) OVER ({SERIES_WINDOW})')} AS r) FROM indicated
    WHERE date >= DATE '2023-01-01')
SELECT symbol, date, close, volume, sma_20, sma_50,
    100 * close / nullif(first_value(close) OVER {CUMULATIVE_WINDOW}, 0) AS relative_performance, symbol = 'MKT.IDX' AS is_base,
    {strict('stddev_samp', 'r', 20)} * sqrt(252) AS realized_volatility
FROM charted"""
