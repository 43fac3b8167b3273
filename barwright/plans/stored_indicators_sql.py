"""DuckDB query for the indicators persisted by a refresh."""

from barwright.plans.common_sql import ENRICHED, CUMULATIVE_WINDOW, expand_template
from barwright.plans.daily_sql import DAILY_PRICE_LOAD
from barwright.schemas import STORED_INDICATORS

# Results are left unrounded because floating-point error can push a value at a rounding midpoint either way.
UNROUNDED_REFRESH = f"""WITH store AS ({DAILY_PRICE_LOAD}),
cleaned AS (SELECT symbol, date, {expand_template('#::DOUBLE AS #')}, volume FROM store), {ENRICHED}
SELECT symbol, date, action <> 'kept' AS loaded, store.close, {expand_template('enriched."#"', STORED_INDICATORS)}
FROM store JOIN enriched USING (symbol, date) QUALIFY bool_or(loaded) OVER {CUMULATIVE_WINDOW}"""
