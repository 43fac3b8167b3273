"""DuckDB reference queries for the expected output of each stream after all input has been processed."""

from barwright.plans.common_sql import (
    BARS,
    ENRICHED,
    FEED,
    INDICATED,
    PAYLOAD_BARS,
    PAYLOADS,
    QUOTES,
    build_cleaned_cte,
    extract_json_field,
    signal,
    strict,
)

INCREMENTAL_REFRESH = f"""WITH {PAYLOAD_BARS}, {FEED},
merged AS (
    SELECT * FROM (SELECT * FROM payload_bars UNION ALL BY NAME SELECT * FROM feed SEMI
        JOIN payload_bars USING (symbol))
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, payload_id DESC) = 1),
{build_cleaned_cte('merged')}, {ENRICHED}
SELECT symbol, date, open, high, low, close, volume, daily_return, sma_20, sma_50, sma_200, ema_26, rsi FROM enriched"""

STREAM_MONTHLY_BARS = f"""WITH {FEED}
SELECT symbol, date_trunc('month', date)::DATE AS month, count(*) AS trading_days, arg_min(close, date) AS month_open,
    arg_max(close, date) AS month_close, max(high) AS month_high, min(low) AS month_low,
    sum(coalesce(volume, 0))::BIGINT AS total_volume
FROM feed WHERE close IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_SIGNALS = f"""WITH {INDICATED}
SELECT symbol, n AS total_days, date, close, sma_20, market_position, rsi FROM indicated WHERE recency = 1"""

STREAM_QUOTE_SIGNALS = f"""WITH {QUOTES}, {BARS}
SELECT quote_id, q.symbol, fetched_at, price, close AS prev_close,
    100 * (price - close) / nullif(close, 0) AS change_pct,
    {signal('price', 'total')} AS market_position
FROM (SELECT * FROM quotes WHERE price > 0) q
ASOF LEFT JOIN (SELECT *, {strict('sum', 'close', 20)} AS total FROM bars) b ON b.symbol = q.symbol
    AND b.date < q.fetched_at::DATE"""

STREAM_QUOTE_CANDLES = f"""WITH {QUOTES},
hours AS (
    SELECT symbol, date_trunc('hour', fetched_at) AS hour_start, count(*) AS quotes,
        first(price ORDER BY fetched_at, quote_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY fetched_at, quote_id) AS close, greatest(max(volume), 0) AS day_volume
    FROM quotes WHERE price > 0 AND {extract_json_field('content', 'trading day')} = strftime(fetched_at, '%Y-%m-%d') GROUP BY ALL)
SELECT * REPLACE (max(day_volume) OVER day AS day_volume),
    max(day_volume) OVER day
        - coalesce(max(day_volume) OVER (day ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS volume
FROM hours WINDOW day AS (PARTITION BY symbol, hour_start::DATE ORDER BY hour_start)"""

STREAM_FETCH_HEALTH = f"""WITH {PAYLOADS}, {QUOTES}
SELECT kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS payloads,
    count(*) FILTER (status = 'success') AS succeeded, count(*) FILTER (status = 'throttled') AS throttled,
    count(*) FILTER (status = 'failed') AS failed
FROM (SELECT 'daily' AS kind, fetched_at, status FROM payloads UNION ALL SELECT 'quote', fetched_at, status FROM quotes)
GROUP BY ALL"""
