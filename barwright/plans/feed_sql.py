"""DuckDB reference queries for the raw feed jobs."""

from barwright.plans.common_sql import (
    ENRICHED,
    FEED,
    SERIES_WINDOW,
    STORED,
    VALUES,
    build_cleaned_cte,
    expand_template,
)

DEDUPE_BARS = f"WITH {FEED} SELECT * FROM feed"

MISSING_DATES = """WITH absent AS (
    SELECT symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS missing_date
    FROM raw_bars GROUP BY symbol
    EXCEPT SELECT symbol, date FROM raw_bars)
SELECT symbol, missing_date, (count(*) OVER (PARTITION BY symbol, run))::INTEGER AS gap_days
FROM (SELECT *, missing_date - (row_number() OVER (PARTITION BY symbol ORDER BY missing_date))::INTEGER AS run
    FROM absent)"""

OUTLIER_BOUNDS = f"""WITH {FEED}, {build_cleaned_cte('feed')},
measures AS (
    {expand_template("SELECT symbol, '#' AS measure, # AS x, #_q[1] AS q1, #_q[2] AS q3 FROM filled JOIN quartiles USING (symbol)",
          ('close', 'volume'), ' UNION ALL ')})
SELECT symbol, measure, q1, q3, lower_bound, upper_bound,
    count(*) FILTER (lower_bound - x > 1e-9 OR x - upper_bound > 1e-9) AS outliers
FROM (SELECT *, q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound FROM measures)
GROUP BY ALL"""

CLEAN_BARS = f"WITH {FEED}, {build_cleaned_cte('feed')} SELECT * FROM cleaned"


def _build_audit_query(step: str, before_table: str, after_table: str) -> str:
    diff_template = f"""
    SELECT symbol, date, '{step}' AS step, '#' AS measure, a.#::DOUBLE AS old_value, b.# AS new_value
    FROM {before_table} a JOIN {after_table} b USING (symbol, date) WHERE a.# IS DISTINCT FROM b.#"""
    return expand_template(diff_template, VALUES, " UNION ALL")


CLEANING_AUDIT = f"""WITH {FEED}, {build_cleaned_cte('feed')}
{_build_audit_query('fill_missing', 'feed', 'filled')} UNION ALL
{_build_audit_query('cap_outliers', 'filled', 'capped')} UNION ALL
{_build_audit_query('repair_ohlc', 'capped', 'cleaned')}"""

ENRICH_BARS = (
    f"WITH {FEED}, {build_cleaned_cte('feed')}, {ENRICHED} SELECT * FROM enriched"
)

TRAILING_YEARS = f"WITH {FEED} SELECT * EXCLUDE (ingest_seq, removed) FROM feed WHERE date > DATE '2021-02-25'"

DATA_QUALITY_REPORT = f"""WITH {FEED},
disorder AS (
    SELECT symbol, count(*) FILTER (date < reached) AS out_of_order_rows
    FROM (
        SELECT *, max(date) OVER (PARTITION BY symbol ORDER BY ingest_seq) AS reached
        FROM (SELECT DISTINCT symbol, date, ingest_seq FROM raw_bars))
    GROUP BY symbol)
SELECT symbol, sum(removed + 1)::BIGINT AS raw_rows, out_of_order_rows, count(*) AS bar_count,
    max(date) - min(date) + 1 - count(*) AS missing_days, coalesce(max(gap), 0) AS longest_gap,
    count(*) FILTER ({expand_template('# IS NULL', separator=' OR ')}) AS null_price_bars,
    count(*) FILTER (volume IS NULL) AS null_volume_bars,
    count(*) FILTER (high < low OR close < low OR close > high) AS inconsistent_bars
FROM (SELECT *, date - lag(date) OVER ({SERIES_WINDOW}) - 1 AS gap FROM feed) JOIN disorder USING (symbol)
GROUP BY ALL"""

BAR_REVISIONS = """WITH deliveries AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol, date ORDER BY ingest_seq) AS old_close
    FROM (SELECT DISTINCT symbol, date, ingest_seq, fetched_at, close FROM raw_bars WHERE isfinite(close)))
SELECT symbol, date, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) AS revision,
    ingest_seq, fetched_at, old_close, close AS new_close, (fetched_at::DATE - date)::INTEGER AS days_late
FROM deliveries WHERE close <> old_close"""

_MISMATCH_TEMPLATE = """CASE
    WHEN coalesce(abs(TRY_CAST(f.#::VARCHAR AS DECIMAL(38, 20)) - s.#) > 0.00005, abs(f.# - s.#) > 1) THEN '#' END"""

STORE_RECONCILIATION = f"""WITH {FEED}, {STORED},
paired AS (
    SELECT symbol, date, f.ingest_seq, f.close AS feed_close, s.close AS stored_close,
        nullif(concat_ws(',', {expand_template(_MISMATCH_TEMPLATE)}, CASE WHEN f.volume <> s.volume THEN 'volume' END), '')
            AS differing_columns
    FROM feed f FULL JOIN stored s USING (symbol, date))
SELECT symbol, date,
    CASE WHEN stored_close IS NULL THEN 'not_stored' WHEN ingest_seq IS NULL THEN 'not_in_feed'
         WHEN differing_columns IS NOT NULL THEN 'differs' END AS issue,
    differing_columns, feed_close, stored_close
FROM paired WHERE issue IS NOT NULL"""

EXACT_FEED_COVERAGE = """WITH months AS (SELECT date_trunc('month', date)::DATE AS month, symbol, date FROM raw_bars)
SELECT month, count(*) AS raw_rows, count(DISTINCT symbol) AS symbol_count, count(DISTINCT (symbol, date)) AS bar_count,
    (SELECT count(DISTINCT symbol) FROM months earlier WHERE earlier.month <= months.month) AS symbols_so_far
FROM months GROUP BY month"""
