"""DuckDB reference queries for the daily price load and the scheduled daily run."""

from barwright.plans.common_sql import ENRICHED, change, build_cleaned_cte, signal
from barwright.plans.ingestion_sql import CHOSEN_PAYLOADS
from barwright.plans.loading_sql import UPSERTED, build_accepted_cte

_LOADED = f"""{CHOSEN_PAYLOADS},
extracted AS (SELECT * FROM payload_bars
    WHERE payload_id IN (SELECT payload_id FROM chosen WHERE missing_columns IS NULL)),
{build_cleaned_cte('extracted')}, {ENRICHED}, {build_accepted_cte('enriched')}, {UPSERTED}"""

DAILY_PRICE_LOAD = f"""WITH {_LOADED}
SELECT u.* EXCLUDE (created_at, action), daily_return, sma_20, sma_50, rsi, action
FROM upserted u LEFT JOIN accepted USING (symbol, date)"""

SCHEDULED_DAILY_RUN = f"""WITH {_LOADED},
totals AS (
    SELECT symbol, count(*) AS total_days, count(*) FILTER (action <> 'kept') AS loaded_days, max(date) AS end_date,
        arg_max(close, date) AS last_close, sum(close) FILTER (recency <= 20) AS recent,
        arg_min(close, date) FILTER (year(date) = 2026) AS year_start
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS recency FROM upserted)
    WHERE symbol IN (SELECT symbol FROM watchlists)
    GROUP BY symbol HAVING count(*) >= 30)
SELECT * EXCLUDE (recent, year_start), {signal('last_close', 'recent')} AS market_position,
    CASE WHEN year_start IS NULL THEN 0 ELSE {change('last_close', 'year_start')} END AS ytd_return_pct
FROM totals"""
