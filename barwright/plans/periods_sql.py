"""DuckDB queries for the period reports."""

from barwright.plans.common_sql import (
    VALID_RETURNS,
    SERIES_WINDOW,
    CUMULATIVE_WINDOW,
    STORED,
    change,
    deviation,
    ema,
    last,
    rounded_ratio,
    rounded_pct_change,
)

_SINCE_START = (
    f"{STORED}, period AS (SELECT * FROM stored WHERE date >= DATE '2025-01-01')"
)
_REPORT_YEAR = f"{STORED}, period AS (SELECT * FROM stored WHERE year(date) = 2025)"

MONTHS = f"""{STORED},
months AS (
    SELECT symbol, date_trunc('month', date)::DATE AS month, min(date) AS first_trading_day,
        max(date) AS last_trading_day,
        count(*) AS trading_days, arg_min(close, date) AS month_open, arg_max(close, date) AS month_close,
        max(high) AS month_high, min(low) AS month_low, sum(volume)::BIGINT AS total_volume,
        {change('month_close', 'month_open')} AS monthly_return
    FROM stored GROUP BY 1, 2)"""

MOVING_AVERAGE_REPORT = f"""WITH {_SINCE_START}
SELECT symbol, date, close, avg(close) OVER {last(7)} AS sma_7, avg(close) OVER {last(20)} AS sma_20 FROM period"""

EMA_REPORT = f"WITH {_SINCE_START} SELECT symbol, date, close, round({ema('close', 10)}, 4) AS ema_10 FROM period"

MONTH_TO_DATE_RETURNS = f"""WITH {MONTHS}
SELECT symbol, month, first_trading_day, last_trading_day, trading_days AS trading_days_count,
    {rounded_pct_change('month_close', 'month_open', 2)} AS mtd_return_percentage
FROM months WHERE month >= DATE '2025-01-01'"""

MONTHLY_PERFORMANCE = (
    f"WITH {MONTHS} SELECT * EXCLUDE (first_trading_day, last_trading_day) FROM months"
)

VOLATILITY_REPORT = f"""WITH {VALID_RETURNS}
SELECT symbol, date, close, r AS daily_return,
    round(stddev_samp(r) OVER {last(20)} * sqrt(252), 2) AS volatility_20d_annualized
FROM kept"""

VOLATILITY_COMPARISON = f"""WITH {VALID_RETURNS}
SELECT symbol, round(avg(r)::DECIMAL(38, 12), 4)::DOUBLE AS avg_daily_return,
    round(({deviation('r')})::DECIMAL(38, 12), 4)::DOUBLE AS daily_volatility_std,
    round({deviation('r')} * sqrt(252), 2) AS annualized_volatility,
    min({rounded_pct_change('close', 'prev', 2)}) AS max_day_loss, max({rounded_pct_change('close', 'prev', 2)}) AS max_day_gain
FROM kept GROUP BY symbol"""

YTD_RETURN_SERIES = f"""WITH {_REPORT_YEAR}
SELECT *, {rounded_pct_change('close', 'year_start_price', 2)} AS ytd_return_percentage
FROM (SELECT symbol, date, close, first_value(close) OVER {CUMULATIVE_WINDOW} AS year_start_price FROM period)"""

VOLUME_TREND = f"""WITH {_REPORT_YEAR}
SELECT symbol, date, volume, (sum(volume) OVER {CUMULATIVE_WINDOW})::BIGINT AS ytd_cumulative_volume,
    ({rounded_ratio(f'sum(volume) OVER {last(20)}', f'count(*) OVER {last(20)}', 0)})::BIGINT AS avg_volume_20d
FROM period"""

PRICE_CHANGES = f"""WITH {_SINCE_START}
SELECT *, {rounded_pct_change('close', 'prev_day_close', 2)} AS daily_change_pct,
    {rounded_pct_change('close', 'prev_week_close', 2)} AS weekly_change_pct,
    {rounded_pct_change('close', 'prev_month_close', 2)} AS monthly_change_pct
FROM (
    SELECT symbol, date, close, lag(close, 1) OVER w AS prev_day_close, lag(close, 5) OVER w AS prev_week_close,
        lag(close, 20) OVER w AS prev_month_close
    FROM period WINDOW w AS ({SERIES_WINDOW}))"""


def _price_quantile(percentile: int) -> str:
    lower_index = f"(n - 1) * {percentile} // 100 + 1"
    fraction_pct = f"(n - 1) * {percentile} % 100"
    price_delta = f"coalesce(closes[{lower_index} + 1] - closes[{lower_index}], 0)"
    return f"round(closes[{lower_index}] + {price_delta} * ({fraction_pct})::INTEGER * 0.01, 2)::DOUBLE"


PRICE_PERCENTILES = f"""WITH {_SINCE_START}
SELECT symbol, {_price_quantile(25)} AS q1_25th, {_price_quantile(50)} AS median_50th, {_price_quantile(75)} AS q3_75th,
    {_price_quantile(90)} AS p90_90th, closes[-1] AS max_price, closes[1] AS min_price
FROM (SELECT symbol, list(close ORDER BY close) AS closes, count(*) AS n FROM period GROUP BY symbol)"""
