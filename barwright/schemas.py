"""Schema definitions for the input tables and the price store."""

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

# Indicator columns persisted in the price store.
STORED_INDICATORS = (
    "daily_return",
    "log_return",
    "cumulative_return",
    "sma_20",
    "sma_50",
    "sma_200",
    "ema_12",
    "ema_26",
    "macd",
    "macd_signal",
    "macd_histogram",
    "rsi",
    "atr",
    "volatility",
    "volatility_annualized",
    "pivot",
    "r1",
    "s1",
    "r2",
    "s2",
)

TABLES = {
    "stocks": """
        stock_id bigint, symbol string, company_name string, exchange string, sector string, industry string,
        market_cap decimal(15,2), is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "daily_prices": """
        price_id bigint, stock_id bigint, date date,
        open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), adjusted_close decimal(12,4),
        volume bigint, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "raw_bars": """
        ingest_seq bigint, symbol string, date date,
        open double, high double, low double, close double, volume bigint, fetched_at timestamp_ntz""",
    "daily_payloads": "payload_id bigint, symbol string, outputsize string, fetched_at timestamp_ntz, body string",
    "quote_payloads": "quote_id bigint, symbol string, fetched_at timestamp_ntz, body string",
    "processed_files": "file_id bigint, file_name string, written_at timestamp_ntz, content string",
    "watchlists": "watchlist_id bigint, symbol string, added_at timestamp_ntz",
    "dashboard_requests": """
        request_id bigint, requested_at timestamp_ntz, symbols array<string>, start_date date, end_date date""",
    "store_copies": """
        copy_id bigint, bucket_id bigint, month date, written_at timestamp_ntz, committed_at timestamp_ntz,
        size_bytes bigint""",
}

STORED_STOCKS = (
    TABLES["stocks"] + ", first_data_date date, last_data_date date, stale_from date"
)

# source_id identifies the payload, file or feed row that a bar came from. inserted_in and written_in are the store
# versions in which the bar was inserted and last written.
STORED_PRICES = ", ".join(
    [
        TABLES["daily_prices"],
        *(f"`{name}` decimal(12,4)" for name in STORED_INDICATORS),
        "source_id bigint, inserted_in int, written_in int, month date",
    ]
)

# Store tables with a few rows per stock. A row with a null date is a placeholder for a stock with no other rows.
STOCK_TABLES = {
    "stocks": STORED_STOCKS,
    "last_bars": """
        stock_id bigint, date date,
        open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), volume bigint""",
    "indicator_state": """
        stock_id bigint, date date,
        ema_12 double, ema_26 double, macd_signal double, growth double, warm_up_from date""",
}
