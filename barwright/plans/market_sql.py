"""DuckDB queries for the market-wide reports."""

from barwright.plans.common_sql import (
    INDICATED,
    VALID_RETURNS,
    SECTORS,
    SERIES_WINDOW,
    STORED,
    change,
    expand_template,
    rounded_ratio,
    rounded_pct_change,
    signal,
    strict,
    to_ticks,
)
from barwright.plans.periods_sql import MONTHS

_ROUNDED_RETURNS = f"""{VALID_RETURNS},
gains AS (SELECT date, symbol, {rounded_pct_change('close', 'prev', 4)} AS daily_return FROM kept)"""

LATEST_METRICS = f"""WITH {INDICATED}
SELECT symbol, date, close, daily_return, rsi, volatility_annualized, CASE WHEN r > 0 THEN 'up'
    ELSE 'down' END AS direction
FROM indicated WHERE recency = 1"""

LATEST_PRICES = f"""WITH {INDICATED}
SELECT symbol, company_name, date, close, daily_return, volume, rsi, volatility_annualized
FROM indicated JOIN stocks USING (symbol) WHERE recency = 1 AND date >= DATE '2026-02-20'"""

RECENT_EXPORT = f"""WITH {INDICATED}
SELECT symbol, date, close, daily_return, sma_20, sma_50, rsi, volatility_annualized, volume
FROM indicated WHERE date >= (SELECT max(date) - 30 FROM daily_prices)"""

DAILY_PERFORMER_RANKS = f"""WITH {_ROUNDED_RETURNS}
SELECT *, (rank() OVER (PARTITION BY date ORDER BY daily_return DESC))::INTEGER AS best_performer_rank,
    (rank() OVER (PARTITION BY date ORDER BY daily_return))::INTEGER AS worst_performer_rank
FROM gains"""

TOP_ROWS = f"""WITH {_ROUNDED_RETURNS}
SELECT (row_number() OVER (ORDER BY date DESC, daily_return DESC, symbol))::INTEGER AS row_no, * FROM gains
QUALIFY row_no <= 30"""

TOP_VOLUME_PER_DAY = f"""WITH {STORED}
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY volume DESC, symbol))::INTEGER AS volume_rank, symbol,
    volume
FROM stored WHERE date >= DATE '2026-01-26' QUALIFY volume_rank <= 3"""

MARKET_SNAPSHOT = f"""WITH {VALID_RETURNS},
windowed AS (
    SELECT *, sum(close) OVER w AS total, count(*) OVER w AS size, stddev_samp(r) OVER w AS std,
        sum(volume) OVER (PARTITION BY symbol, year(date) ORDER BY date) AS year_volume
    FROM kept WINDOW w AS ({SERIES_WINDOW} ROWS 19 PRECEDING))
SELECT symbol, date, close, {rounded_ratio(to_ticks('total'), 'size * 10000', 2)} AS sma_20,
    round(std * sqrt(252), 2) AS volatility_20d, {signal('close', 'total', 'size')} AS market_position,
    (rank() OVER (ORDER BY volume DESC))::INTEGER AS volume_rank, year_volume::BIGINT AS cumulative_volume_ytd
FROM windowed WHERE date = (SELECT max(date) FROM daily_prices)"""

MARKET_BREADTH = f"""WITH {INDICATED},
days AS (
    SELECT date, count(*) AS traded, count(*) FILTER (close > prev) AS advancers,
        count(*) FILTER (close < prev) AS decliners,
        count(*) FILTER (market_position = 'OVERBOUGHT') AS overbought,
        count(*) FILTER (market_position = 'OVERSOLD') AS oversold,
        count(*) FILTER (high = top) AS at_high, count(*) FILTER (low = bottom) AS at_low
    FROM (SELECT *, {strict('max', 'high', 20)} AS top, {strict('min', 'low', 20)} AS bottom FROM indicated)
    GROUP BY date)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line FROM days"""

SIGNAL_EPISODES = f"""WITH {INDICATED},
numbered AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol, market_position ORDER BY date) AS run,
        {expand_template(change(f'lead(close, #) OVER ({SERIES_WINDOW})', 'close') + ' AS after_#', (5, 20))}
    FROM indicated)
SELECT symbol, min(date) AS start_date, market_position AS signal, max(date) AS end_date, count(*) AS bar_count,
    min(recency) = 1 AS ongoing, {expand_template('arg_min_null(after_#, date) AS return_#d_after', (5, 20))}
FROM numbered WHERE market_position <> 'NEUTRAL' GROUP BY symbol, market_position, run"""

SECTOR_PERFORMANCE = f"""WITH {MONTHS}, {SECTORS}
SELECT sector, month, count(*) AS members, sum(total_volume)::BIGINT AS total_volume, avg(monthly_return) AS avg_return,
    median(monthly_return) AS median_return, sum(monthly_return * weight) / sum(weight) AS cap_weighted_return
FROM (
    SELECT *, CASE WHEN market_cap > 0 AND monthly_return IS NOT NULL THEN market_cap END AS weight
    FROM months JOIN sectors USING (symbol))
GROUP BY ALL"""
