"""DuckDB queries for stock splits, backtests and point-in-time signals."""

from barwright.plans.common_sql import (
    BARS,
    INDICATED,
    SERIES_WINDOW,
    CUMULATIVE_WINDOW,
    change,
    expand_template,
    format_fixed_point,
    rounded_ratio,
    strict,
    to_ticks,
)

_SPLITS = f"""{BARS},
splits AS (
    SELECT symbol, date, prev_date, prev AS prev_close, close, if(close < prev, 'forward', 'reverse') AS kind, ratio,
        r AS daily_return, 100 * (close / if(close < prev, prev / ratio, prev::DOUBLE * ratio) - 1) AS adjusted_return
    FROM (
        SELECT *, lag(date) OVER ({SERIES_WINDOW}) AS prev_date, {to_ticks('greatest(close, prev)')} AS greater,
            {to_ticks('least(close, prev)')} AS lesser, ({rounded_ratio('greater', 'lesser', 0)})::BIGINT AS ratio
        FROM bars)
    WHERE close > 0 AND prev > 0 AND date - prev_date <= 30 AND ratio >= 2
        AND 20 * greater BETWEEN 19 * ratio * lesser AND 21 * ratio * lesser)"""

SUSPECTED_SPLITS = f"WITH {_SPLITS} SELECT * FROM splits"

SPLIT_ADJUSTED_PRICES = f"""WITH {_SPLITS},
adjusted AS (
    SELECT symbol, date, price_factor, {expand_template('# * price_factor AS adj_#')}, volume / price_factor AS adj_volume
    FROM (
        SELECT *, (SELECT coalesce(product(if(kind = 'forward', 1 / ratio, ratio)), 1) FROM splits s
            WHERE s.symbol = b.symbol AND s.date > b.date) AS price_factor
        FROM bars b))
SELECT *, 100 * (adj_close / nullif(lag(adj_close) OVER ({SERIES_WINDOW}), 0) - 1) AS adjusted_return FROM adjusted"""

SIGNAL_BACKTEST = f"""WITH {INDICATED},
holdings AS (
    SELECT *, max(if(market_position = 'OVERSOLD', n, 0)) OVER {CUMULATIVE_WINDOW}
        > max(if(market_position = 'OVERBOUGHT', n, 0)) OVER {CUMULATIVE_WINDOW} AS held
    FROM indicated),
equities AS (
    SELECT *, product(1 + coalesce(if(was_held, r / 100, 0), 0)) OVER {CUMULATIVE_WINDOW} AS equity
    FROM (SELECT *, lag(held, 1, false) OVER ({SERIES_WINDOW}) AS was_held FROM holdings))
SELECT symbol, count(*) FILTER (held AND NOT was_held) AS trades, arg_max(held, date) AS still_held,
    count(*) FILTER (was_held) AS days_held, 100 * (arg_max(equity, date) - 1) AS strategy_return,
    min(100 * (equity / peak - 1)) AS strategy_max_drawdown,
    {change('arg_max(close, date)', 'arg_min(close, date)')} AS buy_hold_return
FROM (SELECT *, max(equity) OVER {CUMULATIVE_WINDOW} AS peak FROM equities)
GROUP BY symbol HAVING count(*) >= 30"""


def _build_as_of_query(as_of_table: str, predicate: str) -> str:
    """Build a query for the latest close, SMA and signal per ``as_of_table`` row, from bars matching ``predicate``."""
    return f"""
    SELECT symbol, as_of, count(*) AS known_bars, max(date) AS last_date, arg_max(close, date) AS last_close,
        CASE WHEN count(*) >= 20 THEN list_avg(list(close ORDER BY date DESC)[:20]) END AS sma_20,
        CASE WHEN last_close > sma_20 * (1.05 + 1e-9) THEN 'OVERBOUGHT'
            WHEN last_close < sma_20 * (0.95 - 1e-9) THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS market_position
    FROM (
        SELECT symbol, as_of, date, arg_max(close, ingest_seq) AS close
        FROM {as_of_table} JOIN usable USING (symbol) WHERE {predicate} GROUP BY ALL)
    GROUP BY symbol, as_of"""


POINT_IN_TIME_SIGNALS = f"""WITH usable AS (FROM raw_bars WHERE isfinite(close) AND close > 0),
days AS (SELECT DISTINCT symbol, fetched_at::DATE AS as_of FROM usable),
known AS ({_build_as_of_query('days', 'fetched_at::DATE <= as_of')}),
settled AS ({_build_as_of_query('known', 'date <= last_date')})
SELECT symbol, as_of, k.known_bars, k.last_date AS date, k.last_close AS close, k.sma_20, k.market_position,
    s.last_close AS final_close, s.sma_20 AS final_sma_20, s.market_position AS final_position
FROM known k JOIN settled s USING (symbol, as_of)"""

FACTOR_PORTFOLIOS = f"""WITH {INDICATED},
rebalances AS (
    SELECT max(date) AS date, lead(max(date)) OVER months AS next_date, row_number() OVER months AS turn
    FROM daily_prices GROUP BY date_trunc('month', date) WINDOW months AS (ORDER BY max(date))),
measured AS (
    SELECT symbol, date, close, rsi, {strict('stddev_samp', 'r', 20)} AS volatility,
        {expand_template(change('close', f'lag(close, #) OVER ({SERIES_WINDOW})') + ' AS return_#d', (20, 252))}
    FROM indicated),
held AS (
    SELECT m.*, {change('later.close', 'm.close')} AS holding_return
    FROM (FROM measured JOIN rebalances USING (date) WHERE close > 0 AND next_date IS NOT NULL) m
    ASOF JOIN bars later ON later.symbol = m.symbol AND later.date <= m.next_date),
placed AS (
    SELECT *, (1 + 5 * (rank() OVER (sort ORDER BY {format_fixed_point('value', 6)}::DOUBLE) - 1) // count(*) OVER sort)::INT
        AS quintile, avg(holding_return) OVER sort AS market_return
    FROM (UNPIVOT held ON return_20d, return_252d, rsi, volatility INTO NAME factor VALUE value)
    WINDOW sort AS (PARTITION BY factor, date))
SELECT factor, date AS rebalance_date, quintile, count(*) AS members, count(*) - count(stays) AS entrants,
    avg(holding_return) AS avg_return, avg(holding_return) - max(market_return) AS excess_return
FROM placed LEFT JOIN (SELECT factor, symbol, quintile, turn + 1 AS turn, true AS stays FROM placed)
    USING (factor, symbol, quintile, turn)
GROUP BY ALL"""
