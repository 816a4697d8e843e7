"""marginflow: commerce and advertising analytics on Spark DataFrames.

Raw storefront orders, refunds, marketplace shipments and ad-network reports are
cleaned into views, combined into daily and monthly profit-and-loss tables, ad
creative scorecards and lagged spend-to-revenue correlations, and checked with
data-quality tests. Every function takes and returns DataFrames; nothing passes
table rows through Python.
"""

from marginflow.config import (
    DEFAULT_ACTION_TYPE,
    DEFAULT_ACTIVE_DAYS,
    DEFAULT_HALO_LAGS,
    DEFAULT_TAX_RATE,
    DEFAULT_UTC_OFFSET_HOURS,
)

__all__ = [
    "DEFAULT_ACTION_TYPE",
    "DEFAULT_ACTIVE_DAYS",
    "DEFAULT_HALO_LAGS",
    "DEFAULT_TAX_RATE",
    "DEFAULT_UTC_OFFSET_HOURS",
]
