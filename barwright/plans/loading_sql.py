"""DuckDB queries for the results of the jobs that build and load the price store."""

from barwright.plans.common_sql import (
    FEED,
    NOW,
    STORED,
    VALID_SYMBOL,
    VALUES,
    expand_template,
    normalize_text,
    to_stored_price,
)
from barwright.plans.ingestion_sql import CSV_BARS

_CONFORMED = f"* REPLACE ({expand_template(to_stored_price('#') + ' AS #')}, TRY_CAST(round(volume) AS BIGINT) AS volume)"


def build_accepted_cte(source_table: str) -> str:
    """Build the ``accepted`` CTE: the valid rows of ``source_table``, cast to the store's column types."""
    return f"""
accepted AS (
    SELECT * FROM (SELECT {_CONFORMED} FROM {source_table})
    WHERE {VALID_SYMBOL} AND date IS NOT NULL AND {expand_template('# IS NOT NULL', VALUES, ' AND ')} AND close BETWEEN low
        AND high)"""


UPSERTED = f"""{STORED},
upserted AS (
    SELECT symbol, date, {expand_template('coalesce(a.#, s.#) AS #', VALUES)}, s.adjusted_close,
        CASE WHEN s.close IS NULL THEN {NOW} ELSE s.created_at END AS created_at,
        CASE WHEN a.close IS NULL THEN 'kept' WHEN s.close IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM accepted a FULL JOIN stored s USING (symbol, date))"""

BUILD_PRICE_STORE = f"""WITH {STORED}
SELECT date_trunc('month', date)::DATE AS month, count(*) AS row_count, count(DISTINCT stock_id) AS stock_count,
    min(date) AS first_date, max(date) AS last_date, sum(close) AS close_sum, sum(volume)::BIGINT AS volume_sum
FROM stored WHERE close BETWEEN low AND high GROUP BY ALL"""

UPSERT_PRICES = (
    f"WITH {FEED}, {build_accepted_cte('feed')}, {UPSERTED} SELECT * FROM upserted"
)

INSERT_NEW_PRICES = f"""WITH {STORED}, {FEED}, {build_accepted_cte('feed')}
SELECT symbol, count(*) FILTER (close IS NULL) AS inserted_rows, min(date) AS first_data_date,
    max(date) AS last_data_date
FROM (SELECT DISTINCT symbol, date FROM accepted) FULL JOIN stored USING (symbol, date)
GROUP BY symbol HAVING inserted_rows > 0"""

OFFLINE_CSV_LOAD = f"""WITH {CSV_BARS}, {STORED},
named AS (SELECT * REPLACE ({normalize_text('symbol')} AS symbol) FROM csv_bars), {build_accepted_cte('named')}
SELECT symbol, date, {expand_template('#', VALUES)}, NULL::BIGINT AS file_id FROM stored
UNION ALL
SELECT symbol, date, {expand_template('#', VALUES)}, file_id FROM accepted ANTI JOIN stored USING (symbol, date)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY written_at, file_id, line_no) = 1"""

REPAIR_STORE = f"""WITH {STORED}, {FEED}, {build_accepted_cte('feed')},
judged AS (
    SELECT *, CASE WHEN date = DATE '1970-01-01' THEN 'epoch_date' WHEN least({expand_template('#')}) <= 0 THEN 'bad_price' END
        AS fault
    FROM stored WHERE close BETWEEN low AND high),
repaired AS (
    SELECT price_id, s.symbol, s.date, fault,
        CASE WHEN fault IS NULL THEN 'kept' WHEN a.close IS NULL THEN 'deleted' ELSE 'replaced' END AS action,
        {expand_template('CASE WHEN fault IS NULL THEN s.# ELSE a.# END AS #', VALUES)}
    FROM judged s LEFT JOIN accepted a
        ON a.symbol = s.symbol AND a.date = s.date AND fault = 'bad_price' AND least({expand_template('a.#')}) > 0)
SELECT *, min(date) FILTER (action <> 'deleted') OVER stock AS first_data_date,
    max(date) FILTER (action <> 'deleted') OVER stock AS last_data_date
FROM repaired WINDOW stock AS (PARTITION BY symbol)"""

CHECK_CONSTRAINTS = f"""WITH checked AS (
    SELECT ingest_seq, symbol, date,
        NOT {VALID_SYMBOL} AS bad_symbol,
        symbol NOT IN (SELECT symbol FROM stocks) AS unknown_stock,
        {expand_template('# IS NULL', VALUES, ' OR ')} AS missing_value,
        high < low AS high_below_low,
        close < low OR close > high AS close_out_of_range,
        ingest_seq < max(ingest_seq) OVER (PARTITION BY symbol, date) AS duplicate_key
    FROM (SELECT DISTINCT {_CONFORMED} FROM raw_bars))
SELECT ingest_seq, rule, symbol, date
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (ingest_seq, symbol, date)) INTO NAME rule VALUE broken) WHERE broken"""

# New IDs can be any values greater than the existing ones, so this query omits them.
SYMBOL_REGISTER = f"""WITH seen AS (
    SELECT {normalize_text('symbol')} AS symbol, count(DISTINCT date) AS bar_dates FROM raw_bars GROUP BY 1)
SELECT symbol, CASE WHEN stock_id IS NOT NULL THEN 'known' WHEN {VALID_SYMBOL} THEN 'new' ELSE 'rejected' END AS status,
    stock_id, CASE WHEN status = 'new' THEN symbol || ' Inc.' ELSE company_name END AS company_name,
    coalesce(bar_dates, 0) AS bar_dates
FROM stocks FULL JOIN seen USING (symbol)"""

REFRESH_DATE_RANGES = f"""
SELECT stock_id, symbol, min(date) AS first_data_date, max(date) AS last_data_date,
    CASE WHEN count(date) > 0 THEN {NOW} ELSE s.updated_at END AS updated_at
FROM stocks s LEFT JOIN daily_prices USING (stock_id) GROUP BY stock_id, symbol, s.updated_at"""

STORE_RETENTION = f"""
SELECT copy_id, bucket_id, month, size_bytes, lead(copy_id) OVER part AS superseded_by,
    lead(committed_at) OVER part AS superseded_at, superseded_at + INTERVAL 7 DAY AS removable_at,
    removable_at <= {NOW} AS removable
FROM store_copies WHERE committed_at IS NOT NULL
WINDOW part AS (PARTITION BY bucket_id, month ORDER BY committed_at, copy_id) QUALIFY superseded_by IS NOT NULL"""
