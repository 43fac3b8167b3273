"""Shared SQL fragments for the DuckDB reference queries, which are simple, unoptimized equivalents of the jobs.

The query constants are common table expressions (CTEs). All queries assume the default settings.
"""

NOW = "TIMESTAMP '2026-02-25 20:00:00'"
SERIES_WINDOW = "PARTITION BY symbol ORDER BY date"
CUMULATIVE_WINDOW = f"({SERIES_WINDOW} ROWS UNBOUNDED PRECEDING)"
VALID_SYMBOL = "regexp_full_match(symbol, '[A-Z.]{1,10}')"
PRICE_COLUMNS = ("open", "high", "low", "close")
VALUES = (*PRICE_COLUMNS, "volume")


def expand_template(
    template: str, names: tuple = PRICE_COLUMNS, separator: str = ", "
) -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("#", str(name)) for name in names)


def last(window_size: int) -> str:
    return f"({SERIES_WINDOW} ROWS {window_size - 1} PRECEDING)"


def strict(aggregate: str, value: str, window_size: int) -> str:
    return f"CASE WHEN count({value}) OVER {last(window_size)} = {window_size} THEN {aggregate}({value}) OVER {last(window_size)} END"


def to_ticks(price: str) -> str:
    return f"(({price})::DECIMAL(30, 4) * 10000)::HUGEINT"


def change(price: str, base: str) -> str:
    """Return SQL for the percent change between two decimal prices."""
    return f"(100 * ({to_ticks(price)} - {to_ticks(base)}))::BIGINT / nullif({to_ticks(base)}, 0)::BIGINT"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero."""
    magnitude = f"(2 * abs({numerator}) * {10**digits} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::BIGINT / {10**digits}"


def rounded_pct_change(price: str, base: str, digits: int) -> str:
    return rounded_ratio(
        f"100 * ({to_ticks(price)} - {to_ticks(base)})", to_ticks(base), digits
    )


def signal(price: str, total: str, count: str = "20") -> str:
    scaled_price = f"({price})::DECIMAL(30, 8) * {count}"
    return f"""CASE WHEN {scaled_price} > 1.05 * {total} THEN 'OVERBOUGHT'
        WHEN {scaled_price} < 0.95 * {total} THEN 'OVERSOLD' ELSE 'NEUTRAL' END"""


def pearson(a: str, b: str, over_clause: str = "") -> str:
    both_non_constant = expand_template(
        f"min(#) {over_clause} < max(#) {over_clause}", (a, b), " AND "
    )
    return f"CASE WHEN {both_non_constant} THEN corr({a}, {b}) {over_clause} END"


def deviation(value: str) -> str:
    return f"CASE WHEN min({value}) < max({value}) THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0 END"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    pattern = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN {finite_or_null(f'TRY_CAST({text} AS DOUBLE)')} END"


def parse_integer(text: str) -> str:
    return f"CASE WHEN {number(text)} % 1 = 0 THEN TRY_CAST({text} AS BIGINT) END"


def to_stored_price(value: str) -> str:
    return f"TRY_CAST(TRY_CAST({value}::VARCHAR AS DECIMAL(30, 4)) AS DECIMAL(12, 4))"


def format_fixed_point(value: str, digits: int = 2) -> str:
    return f"({value})::VARCHAR::DECIMAL(38, 18)::DECIMAL(38, {digits})::VARCHAR"


def normalize_text(text: str) -> str:
    return rf"upper(regexp_replace({text}, '^\s+|\s+$', '', 'g'))"


def extract_json_field(document: str, name: str) -> str:
    """Return SQL for the string value of the last JSON object entry whose key matches ``<prefix>. <name>``."""
    entries = f"list_zip(json_keys({document}), json_extract_string({document}, '$.*'))"
    return rf"list_filter({entries}, lambda e: regexp_extract(e[1], '^.*?\. (.*)$', 1) = '{name}')[-1][2]"


def ema(value: str, span: int) -> str:
    values = (
        f"list({value}::DOUBLE) FILTER ({value} IS NOT NULL) OVER {CUMULATIVE_WINDOW}"
    )
    return f"list_reduce({values}, lambda e, x: e + (x - e) * 2 / {span + 1})"


def classify_payloads(table: str, key: str) -> str:
    """Build a query for the distinct payloads in ``table`` with their status, reason and content."""
    return f"""
    SELECT * EXCLUDE (body, doc, rule),
        CASE rule WHEN 'success' THEN 'success' WHEN 'Note' THEN 'throttled' ELSE 'failed' END AS status,
        CASE WHEN rule IN ('malformed', 'no series') THEN rule
             WHEN rule <> 'success' THEN json_extract_string(doc, '/' || rule) END AS reason,
        CASE WHEN rule = 'success' THEN json_extract(doc, '/{key}') END AS content
    FROM (
        SELECT *, CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_exists(doc, '/Error Message') THEN 'Error Message'
            WHEN json_exists(doc, '/Note') THEN 'Note'
            WHEN json_type(doc, '/{key}') = 'OBJECT' THEN 'success'
            WHEN json_exists(doc, '/Information') THEN 'Information'
            ELSE 'no series' END AS rule
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {table}))"""


def build_cleaned_cte(source: str) -> str:
    """Build the CTEs that produce ``cleaned`` from ``source``, which must have one row per symbol and date."""
    capped_columns = ("close", "volume")
    iqr_margin = "3 * (#_q[2] - #_q[1])"
    clip_template = f"CASE WHEN # IS NOT NULL THEN least(greatest(#, #_q[1] - {iqr_margin}), #_q[2] + {iqr_margin}) END AS #"
    return f"""
filled AS (
    SELECT symbol, date, {expand_template(f'last_value(# IGNORE NULLS) OVER {CUMULATIVE_WINDOW} AS #')}, coalesce(volume, 0)::DOUBLE AS volume
    FROM {source}),
quartiles AS (SELECT symbol, {expand_template('quantile_cont(#, [0.25, 0.75]) AS #_q', capped_columns)} FROM filled GROUP BY symbol),
capped AS (SELECT symbol, date, open, high, low, {expand_template(clip_template, capped_columns)} FROM filled JOIN quartiles USING (symbol)),
cleaned AS (
    SELECT * REPLACE (least(open, close) AS open, greatest(high, close) AS high, least(low, close) AS low)
    FROM capped)"""


STORED = """
stored AS (SELECT s.symbol, p.* FROM daily_prices p JOIN stocks s USING (stock_id))"""

BARS = f"""{STORED},
bars AS (
    SELECT *, {change('close', 'prev')} AS r, coalesce({to_ticks('close - prev')}, 0) AS move
    FROM (
        SELECT symbol, date, open, high, low, close, volume, lag(close) OVER ({SERIES_WINDOW}) AS prev,
            row_number() OVER ({SERIES_WINDOW}) AS n, row_number() OVER ({SERIES_WINDOW} DESC) AS recency
        FROM stored))"""

INDICATED = f"""{BARS},
indicated AS (
    SELECT *, r AS daily_return,
        {strict('avg', 'close', 20)} AS sma_20,
        {strict('avg', 'close', 50)} AS sma_50,
        {signal('close', strict('sum', 'close', 20))} AS market_position,
        {strict('stddev_samp', 'r', 20)} * sqrt(252) AS volatility_annualized,
        100 * {strict('sum', 'greatest(move, 0)', 14)} / nullif(sum(abs(move)) OVER {last(14)}, 0) AS rsi
    FROM bars)"""

VALID_RETURNS = f"""{BARS},
kept AS (SELECT * FROM bars WHERE date >= DATE '2025-01-01' AND r IS NOT NULL)"""

SECTORS = f"""
sectors AS (SELECT symbol, market_cap, coalesce(nullif({normalize_text('sector')}, ''), 'UNKNOWN') AS sector FROM stocks)"""

FEED = f"""
feed AS (
    SELECT symbol, date, ingest_seq, {expand_template(finite_or_null('#') + ' AS #')}, volume,
        count(*) OVER (PARTITION BY symbol, date) - 1 AS removed
    FROM raw_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq DESC) = 1)"""

ENRICHED = f"""
lagged AS (
    SELECT *, lag(close) OVER ({SERIES_WINDOW}) AS prev,
        {expand_template(f'100 * (close / nullif(lag(close, #) OVER ({SERIES_WINDOW}), 0) - 1) AS return_#d', (1, 5, 20, 252))},
        {ema('close', 12)} AS ema_12, {ema('close', 26)} AS ema_26, (high + low + close) / 3 AS middle
    FROM cleaned),
moved AS (
    SELECT *, ema_12 - ema_26 AS macd, coalesce(close - prev, 0) AS move,
        CASE WHEN prev IS NOT NULL THEN greatest(high - low, abs(high - prev), abs(low - prev)) END AS true_range
    FROM lagged),
enriched AS (
    SELECT symbol, date, open, high, low, close, volume, return_1d AS daily_return,
        100 * ln(CASE WHEN close / nullif(prev, 0) > 0 THEN close / prev END) AS log_return,
        CASE WHEN return_1d IS NOT NULL THEN product(1 + return_1d / 100) OVER {CUMULATIVE_WINDOW} - 1 END AS cumulative_return,
        return_5d, return_20d, return_252d,
        {strict('stddev_samp', 'return_1d', 20)} AS volatility, volatility * sqrt(252) AS volatility_annualized,
        {strict('avg', 'true_range', 14)} AS atr,
        {strict('avg', 'close', 20)} AS sma_20,
        {strict('avg', 'close', 50)} AS sma_50,
        {strict('avg', 'close', 200)} AS sma_200,
        ema_12, ema_26, macd, {ema('macd', 9)} AS macd_signal, macd - {ema('macd', 9)} AS macd_histogram,
        100 * {strict('sum', 'greatest(move, 0)', 14)} / nullif(sum(abs(move)) OVER {last(14)}, 0) AS rsi,
        {strict('max', 'high', 20)} AS rolling_high, {strict('min', 'low', 20)} AS rolling_low,
        middle AS "pivot", 2 * middle - low AS r1, 2 * middle - high AS s1,
        middle + (high - low) AS r2, middle - (high - low) AS s2, {NOW} AS last_updated
    FROM moved)"""

PAYLOADS = f"""
payloads AS ({classify_payloads('daily_payloads', 'Time Series (Daily)')})"""

PAYLOAD_BARS = rf"""{PAYLOADS},
entries AS (
    SELECT payload_id, symbol, fetched_at, unnest(json_keys(content)) AS key,
        unnest(json_extract(content, '$.*')) AS bar, generate_subscripts(json_keys(content), 1) AS place
    FROM payloads),
payload_bars AS (
    SELECT payload_id, symbol, TRY_CAST(key AS DATE) AS date,
        {expand_template(number('#') + ' AS #')}, {parse_integer('volume')} AS volume, fetched_at
    FROM (SELECT *, {expand_template(extract_json_field('bar', '#') + ' AS #', VALUES)} FROM entries)
    WHERE regexp_full_match(key, '\d\d\d\d-\d\d-\d\d') AND TRY_CAST(key AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, key ORDER BY place DESC) = 1)"""

QUOTES = f"""
quotes AS (
    SELECT * REPLACE ({number('price')} AS price, {parse_integer('volume')} AS volume)
    FROM (
        SELECT *, {expand_template(extract_json_field('content', '#') + ' AS #', ('price', 'volume'))}
        FROM ({classify_payloads('quote_payloads', 'Global Quote')})))"""
