"""DuckDB queries for the results of the ingestion jobs."""

from barwright.plans.common_sql import (
    NOW,
    PAYLOAD_BARS,
    PAYLOADS,
    QUOTES,
    STORED,
    VALID_SYMBOL,
    VALUES,
    expand_template,
    number,
)

CSV_BARS = rf"""
files AS (
    SELECT DISTINCT file_id, written_at, file_name[:-17] AS symbol, regexp_split_to_array(content, '\r?\n') AS lines
    FROM processed_files WHERE ends_with(file_name, '_transformed.csv')),
file_lines AS (
    SELECT * EXCLUDE (lines), string_split(lines[1], ',') AS names, unnest(lines) AS line,
        generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM files),
csv_bars AS (
    SELECT file_id, line_no, symbol, written_at,
        TRY_CAST(regexp_extract(fields[coalesce(list_position(names, 'date'), 1)],
                                '^(\d\d\d\d-\d\d-\d\d)([ T]\d.*)?$', 1) AS DATE) AS date,
        {expand_template(number("fields[list_position(names, '#')]") + ' AS #', VALUES)}
    FROM (SELECT *, string_split(line, ',') AS fields FROM file_lines WHERE line_no > 1 AND line <> ''))"""

CHOSEN_PAYLOADS = f"""{PAYLOAD_BARS},
chosen AS (
    SELECT symbol, payload_id, count(date) AS row_count, max(date) AS last_date,
        nullif(concat_ws(',', {expand_template("CASE WHEN count(#) = 0 THEN '#' END", VALUES)}), '') AS missing_columns
    FROM (
        SELECT symbol, payload_id FROM payloads WHERE status = 'success'
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1)
    LEFT JOIN payload_bars USING (symbol, payload_id)
    GROUP BY ALL)"""

PAYLOAD_STATUS = f"""WITH {PAYLOADS}
SELECT payload_id, symbol, status, reason, len(list_distinct(json_keys(content))) AS row_count FROM payloads"""

INGEST_DAILY_JSON = f"WITH {PAYLOAD_BARS} SELECT * FROM payload_bars"

INGEST_QUOTES = f"""WITH {QUOTES},
latest AS (SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, quote_id DESC) = 1)
SELECT symbol, coalesce(replace(status, 'throttled', 'failed'), 'missing') AS status, fetched_at,
    len(list_distinct(json_keys(content)))::INTEGER AS field_count, price, volume
FROM (SELECT DISTINCT symbol FROM watchlists WHERE symbol IS NOT NULL) LEFT JOIN latest USING (symbol)"""

FRESH_PAYLOADS = f"""WITH landed AS (
    SELECT 'daily_' || symbol || '_outputsize_' || outputsize || '.json' AS name, 'daily' AS kind,
        payload_id AS source_id, symbol, fetched_at, INTERVAL 24 HOURS AS lifetime
    FROM daily_payloads
    UNION ALL
    SELECT 'quote_' || symbol || '_.json', 'quote', quote_id, symbol, fetched_at, INTERVAL 1 HOUR FROM quote_payloads)
SELECT translate(name, ' /', '__') AS file_name, kind, source_id, symbol, fetched_at FROM landed
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, source_id DESC) = 1
    AND fetched_at + lifetime > {NOW}"""

READ_BARS_CSV = f"WITH {CSV_BARS} SELECT * EXCLUDE (written_at) FROM csv_bars"

COMBINE_SYMBOLS = f"""WITH {CHOSEN_PAYLOADS}
SELECT symbol, date, {expand_template('#', VALUES)}, payload_id FROM payload_bars SEMI JOIN chosen USING (payload_id)"""

ENRICH_WITH_STATUS = f"""WITH {CHOSEN_PAYLOADS}
SELECT symbol,
    CASE WHEN symbol NOT IN (SELECT symbol FROM daily_payloads) THEN 'not_fetched'
         WHEN payload_id IS NULL THEN 'extract_failed'
         WHEN missing_columns IS NOT NULL THEN 'transform_failed'
         ELSE 'success' END AS status,
    payload_id, missing_columns,
    {expand_template('CASE WHEN missing_columns IS NULL THEN # END AS #', ('row_count', 'last_date'))}
FROM (SELECT symbol FROM watchlists WHERE symbol IS NOT NULL UNION SELECT symbol FROM daily_payloads)
LEFT JOIN chosen USING (symbol)"""

FETCH_PLAN = f"""WITH {STORED}, {PAYLOADS},
stored_days AS (SELECT DISTINCT date FROM daily_prices WHERE date <> DATE '1970-01-01'),
days AS (
    FROM stored_days UNION ALL
    FROM (SELECT unnest(generate_series(max(date) + 1, {NOW}::DATE, INTERVAL 1 DAY))::DATE AS date FROM stored_days)
    WHERE isodow(date) <= 5),
starts AS (SELECT symbol, min(date) AS first_bar FROM stored SEMI JOIN days USING (date) GROUP BY symbol),
gaps AS (
    SELECT symbol, count(*) AS missing_days, min(date) AS first_missing
    FROM (FROM starts JOIN days ON date > first_bar) ANTI JOIN stored USING (symbol, date) GROUP BY symbol),
wanted AS (
    SELECT symbol, missing_days, first_missing,
        if(first_missing IN (FROM days ORDER BY date DESC LIMIT 100), 'compact', 'full') AS outputsize,
        (SELECT count(DISTINCT watchlist_id) FROM watchlists w WHERE w.symbol = tracked.symbol) AS watchers
    FROM (
        SELECT symbol FROM stocks WHERE is_active IS NOT FALSE
        UNION SELECT symbol FROM watchlists ANTI JOIN stocks USING (symbol) WHERE {VALID_SYMBOL}) tracked
    LEFT JOIN starts USING (symbol) LEFT JOIN gaps USING (symbol)
    WHERE first_bar IS NULL OR missing_days > 0),
cached AS (
    SELECT symbol, outputsize, last(payload_id ORDER BY fetched_at, payload_id) AS cached_payload_id
    FROM payloads WHERE status = 'success' AND fetched_at > {NOW} - INTERVAL 24 HOUR GROUP BY ALL)
SELECT * EXCLUDE (place),
    CASE WHEN cached_payload_id IS NULL THEN {NOW} + to_seconds(place // 500 * 86400 + place % 500 * 12) END AS fetch_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY cached_payload_id ORDER BY watchers DESC, symbol) - 1 AS place
    FROM wanted LEFT JOIN cached USING (symbol, outputsize))"""
