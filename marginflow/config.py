"""Business defaults. Each one is also an argument of the functions that use it."""

from decimal import Decimal

# Mexican VAT (IVA) included in storefront prices.
DEFAULT_TAX_RATE = Decimal("0.16")

# Business dates are the UTC wall time shifted by this many hours (fixed UTC-6, no DST).
DEFAULT_UTC_OFFSET_HOURS = -6

# Order statuses that count as revenue in the storefront feed.
PAID_STATUSES = ("paid", "partially_refunded")

# Ad-network action type that counts as a purchase conversion.
DEFAULT_ACTION_TYPE = "purchase"

# Delays, in days, between ad spend and marketplace revenue in the halo report.
DEFAULT_HALO_LAGS = (3, 5, 7)

# A creative is active when it had delivery within this many days before the as-of date.
DEFAULT_ACTIVE_DAYS = 7

# Correlation strength labels: |r| >= 0.7 is strong, >= 0.4 moderate, else weak.
STRONG_CORRELATION = 0.7
MODERATE_CORRELATION = 0.4

PLATFORM_SHOPIFY = "shopify"
PLATFORM_AMAZON = "amazon"
ALL_PLATFORMS = "all_platforms"
