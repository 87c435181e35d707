"""DuckDB reference query for the listings CSV export."""

from dwellscope.plans.shared_sql import PRICED
from dwellscope.sources.schemas import LISTINGS_SCHEMA, TEXT

_EMPTY_TO_NULL_EXPRS = ", ".join(
    f"nullif({c.name}, '') AS {c.name}" for c in LISTINGS_SCHEMA if c.dataType == TEXT
)

EXPORTED_LISTINGS = f"SELECT * REPLACE ({_EMPTY_TO_NULL_EXPRS}) FROM {PRICED}"
