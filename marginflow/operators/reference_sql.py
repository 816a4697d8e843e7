"""Reference SQL (DuckDB dialect) stating what the reports return, for checking them.

Each constant is one query over the raw feeds registered as views under their
feed names (shop_orders, shop_refunds, marketplace_shipments, ad_insights, ads,
ad_creatives, sku_costs). They are written independently of the Spark code,
in plain SQL, so that the tests compare two separate statements of each rule.

DuckDB divides decimals in floating point, so quotients that are rounded to
cents are computed here in integers: a value a / b rounded half away from zero
to hundredths is ``sign(N) * ((2|N| + D) div 2D)`` with N = 100·a·10^sb and
D = b·10^sa over the integer mantissas of a and b.
"""

from __future__ import annotations

PAID = "cancelled_at IS NULL AND financial_status IN ('paid', 'partially_refunded')"
LOCAL = "CAST({ts} - INTERVAL 6 HOUR AS DATE)"


def _cents_quotient(n: str, d: str) -> str:
    """SQL for round(n / d, 2) half away from zero, given integer numerator and denominator."""
    n, d = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    hundredths = f"(CASE WHEN {n} >= 0 THEN (2 * {n} + {d}) // (2 * {d}) ELSE -((2 * (-{n}) + {d}) // (2 * {d})) END)"
    return f"CAST(CAST({hundredths} AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(28, 2))"


def _ratio(a: str, sa: int, b: str, sb: int) -> str:
    """round(a / b, 2) when b > 0 else 0, for decimals a (scale sa) and b (scale sb)."""
    big_a = f"CAST({a} * {10 ** sa} AS HUGEINT)"
    big_b = f"CAST({b} * {10 ** sb} AS HUGEINT)"
    q = _cents_quotient(f"{big_a} * {100 * 10 ** sb}", f"{big_b} * {10 ** sa}")
    return f"(CASE WHEN {b} > 0 THEN {q} ELSE CAST(0 AS DECIMAL(28, 2)) END)"


SHIPPING_AMOUNT = "CAST(json_extract_string(total_shipping_price_set, '$.shop_money.amount') AS DECIMAL(18, 2))"

CLEAN_ORDERS_SQL = f"""
SELECT
  id AS order_id,
  order_number,
  {LOCAL.format(ts="created_at")} AS order_date,
  financial_status AS status,
  CAST(COALESCE(subtotal_price, 0) + COALESCE(total_discounts, 0) + COALESCE({SHIPPING_AMOUNT}, 0) AS DECIMAL(18, 2)) AS gross_revenue,
  CAST(COALESCE(total_discounts, 0) AS DECIMAL(18, 2)) AS discounts,
  CAST(COALESCE({SHIPPING_AMOUNT}, 0) AS DECIMAL(18, 2)) AS shipping,
  'shopify' AS platform,
  'shopify:' || CAST(id AS VARCHAR) AS source_row_id
FROM shop_orders
WHERE {PAID}
"""

LINE_ITEMS_TYPE = '[{"title":"VARCHAR","sku":"VARCHAR","quantity":"VARCHAR","price":"VARCHAR"}]'

ORDER_LINE_COSTS_SQL = f"""
WITH items AS (
  SELECT id, created_at, unnest(from_json(line_items, '{LINE_ITEMS_TYPE}')) AS item
  FROM shop_orders
  WHERE {PAID}
), typed AS (
  SELECT
    id AS order_id,
    {LOCAL.format(ts="created_at")} AS order_date,
    item.title AS product_title,
    item.sku AS sku,
    CAST(item.quantity AS INTEGER) AS quantity,
    CAST(item.price AS DECIMAL(18, 2)) AS unit_price
  FROM items
)
SELECT
  t.order_id, t.order_date, t.product_title, t.sku, t.quantity, t.unit_price,
  CAST(COALESCE(c.cost_per_unit, 0) AS DECIMAL(18, 2)) AS cost_per_unit,
  CAST(t.quantity * COALESCE(c.cost_per_unit, 0) AS DECIMAL(28, 2)) AS line_cogs,
  'shopify' AS platform
FROM typed t LEFT JOIN sku_costs c ON t.sku = c.sku
"""

REFUND_ITEMS_TYPE = (
    '[{"line_item_id":"VARCHAR","subtotal":"VARCHAR","total_tax":"VARCHAR",'
    '"quantity":"VARCHAR","restock_type":"VARCHAR"}]'
)

REFUND_LINES_SQL = f"""
WITH items AS (
  SELECT id, order_id, created_at, unnest(from_json(refund_line_items, '{REFUND_ITEMS_TYPE}')) AS item
  FROM shop_refunds
)
SELECT
  id AS refund_id,
  order_id,
  {LOCAL.format(ts="created_at")} AS refund_date,
  CAST(item.line_item_id AS BIGINT) AS line_item_id,
  CAST(item.subtotal AS DECIMAL(18, 2)) AS refund_subtotal,
  CAST(item.total_tax AS DECIMAL(18, 2)) AS refund_tax,
  CAST(item.quantity AS INTEGER) AS quantity,
  item.restock_type AS restock_type
FROM items
"""

REFUND_TOTALS_SQL = f"""
SELECT
  refund_id, order_id, refund_date,
  CAST(SUM(refund_subtotal) AS DECIMAL(28, 2)) AS refund_amount,
  CAST(SUM(refund_tax) AS DECIMAL(28, 2)) AS refund_tax,
  CAST(SUM(quantity) AS BIGINT) AS units_refunded,
  'shopify' AS platform
FROM ({REFUND_LINES_SQL}) l
GROUP BY refund_id, order_id, refund_date
"""

CLEAN_SHIPMENTS_SQL = f"""
SELECT
  amazon_order_id AS order_id,
  {LOCAL.format(ts="purchase_date")} AS order_date,
  'Shipped' AS status,
  CAST(COALESCE(item_price, 0) AS DECIMAL(18, 2)) AS gross_revenue,
  CAST(COALESCE(item_promotion_discount, 0) AS DECIMAL(18, 2)) AS discounts,
  'amazon' AS platform,
  'amazon:' || amazon_order_id || ':' || COALESCE(amazon_order_item_id, '') AS source_row_id
FROM marketplace_shipments
WHERE amazon_order_id IS NOT NULL
"""

ACTIONS_TYPE = '[{"action_type":"VARCHAR","value":"VARCHAR"}]'


def _action_sum(column: str) -> str:
    return (
        f"CAST(COALESCE((SELECT SUM(CAST(a.value AS DECIMAL(28, 6))) FROM "
        f"(SELECT unnest(from_json({column}, '{ACTIONS_TYPE}')) AS a) t "
        f"WHERE a.action_type = 'purchase'), 0) AS DECIMAL(18, 6))"
    )


CLEAN_AD_INSIGHTS_SQL = f"""
SELECT
  ad_id,
  CAST(date_start AS DATE) AS insight_date,
  CAST(COALESCE(spend, 0) AS DECIMAL(18, 2)) AS spend,
  CAST(COALESCE(impressions, 0) AS INTEGER) AS impressions,
  CAST(COALESCE(clicks, 0) AS INTEGER) AS clicks,
  CAST(COALESCE(reach, 0) AS INTEGER) AS reach,
  CAST(COALESCE(cpm, 0) AS DECIMAL(18, 6)) AS cpm,
  CAST(COALESCE(cpc, 0) AS DECIMAL(18, 6)) AS cpc,
  CAST(COALESCE(ctr, 0) AS DECIMAL(18, 6)) AS ctr,
  {_action_sum("actions")} AS conversions,
  {_action_sum("action_values")} AS conversion_value
FROM ad_insights
WHERE spend IS NOT NULL
"""

CLEAN_CREATIVES_SQL = """
SELECT
  id AS creative_id, name AS creative_name, thumbnail_url, object_type AS creative_type,
  body AS creative_body, title AS creative_title, call_to_action_type AS cta_type,
  _airbyte_extracted_at AS synced_at
FROM ad_creatives
"""

AD_CREATIVE_BRIDGE_SQL = """
SELECT id AS ad_id, json_extract_string(creative, '$.id') AS creative_id
FROM ads
WHERE creative IS NOT NULL
"""

ORDERS_LATEST_VERSION_SQL = """
SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""

INSIGHTS_LATEST_RESTATEMENT_SQL = """
SELECT * FROM ad_insights
QUALIFY row_number() OVER (PARTITION BY ad_id, date_start ORDER BY _airbyte_extracted_at DESC) = 1
"""

SHIPMENTS_DEDUP_SQL = """
SELECT * FROM marketplace_shipments
QUALIFY row_number() OVER (PARTITION BY shipment_item_id) = 1
"""


def _daily_pnl(orders: str, lines: str, refunds: str, shipments: str, insights: str) -> str:
    net_cents = "CAST(net_revenue * 100 AS HUGEINT)"
    return f"""
WITH o AS ({orders}), l AS ({lines}), r AS ({refunds}), s AS ({shipments}), i AS ({insights}),
shop AS (
  SELECT order_date AS date, SUM(gross_revenue) AS gross_revenue, SUM(discounts) AS discounts, COUNT(*) AS orders
  FROM o GROUP BY order_date
),
cogs AS (SELECT order_date AS date, SUM(line_cogs) AS cogs FROM l WHERE order_date IS NOT NULL GROUP BY order_date),
ret AS (SELECT refund_date AS date, SUM(refund_amount) AS returns FROM r WHERE refund_date IS NOT NULL GROUP BY refund_date),
spend AS (SELECT insight_date AS date, SUM(spend) AS spend FROM i WHERE insight_date IS NOT NULL GROUP BY insight_date),
market AS (
  SELECT order_date AS date, SUM(gross_revenue) AS gross_revenue, SUM(discounts) AS discounts, COUNT(*) AS orders
  FROM s GROUP BY order_date
),
unioned AS (
  SELECT shop.date, 'shopify' AS platform, shop.gross_revenue, shop.discounts,
         COALESCE(ret.returns, 0) AS returns, shop.orders, COALESCE(cogs.cogs, 0) AS cogs,
         COALESCE(spend.spend, 0) AS meta_ad_spend
  FROM shop
  LEFT JOIN cogs ON cogs.date = shop.date
  LEFT JOIN ret ON ret.date = shop.date
  LEFT JOIN spend ON spend.date = shop.date
  UNION ALL
  SELECT date, 'amazon', gross_revenue, discounts, 0, orders, 0, 0 FROM market
),
netted AS (SELECT *, gross_revenue - discounts - returns AS net_revenue FROM unioned)
SELECT
  date, platform,
  CAST(gross_revenue AS DECIMAL(28, 2)) AS gross_revenue,
  CAST(discounts AS DECIMAL(28, 2)) AS discounts,
  CAST(returns AS DECIMAL(28, 2)) AS returns,
  CAST(net_revenue AS DECIMAL(28, 2)) AS net_revenue,
  {_cents_quotient(f"{net_cents} * 100", "116")} AS revenue_ex_iva,
  {_cents_quotient(f"{net_cents} * 16", "116")} AS iva_collected,
  CAST(orders AS BIGINT) AS orders,
  CAST(cogs AS DECIMAL(28, 2)) AS cogs,
  CAST(meta_ad_spend AS DECIMAL(28, 2)) AS meta_ad_spend
FROM netted
"""


DAILY_PNL_SQL = _daily_pnl(
    CLEAN_ORDERS_SQL, ORDER_LINE_COSTS_SQL, REFUND_TOTALS_SQL, CLEAN_SHIPMENTS_SQL, CLEAN_AD_INSIGHTS_SQL
)


def _on(sql: str, table: str, replacement: str) -> str:
    """The query with one feed replaced by a derived relation of the same shape."""
    return sql.replace(f"FROM {table}\n", f"FROM ({replacement}) {table}\n")


DAILY_PNL_DEDUPED_SQL = _daily_pnl(
    _on(CLEAN_ORDERS_SQL, "shop_orders", ORDERS_LATEST_VERSION_SQL),
    _on(ORDER_LINE_COSTS_SQL, "shop_orders", ORDERS_LATEST_VERSION_SQL),
    REFUND_TOTALS_SQL,
    _on(CLEAN_SHIPMENTS_SQL, "marketplace_shipments", SHIPMENTS_DEDUP_SQL),
    _on(CLEAN_AD_INSIGHTS_SQL, "ad_insights", INSIGHTS_LATEST_RESTATEMENT_SQL),
)

_MEASURES = ("gross_revenue", "discounts", "returns", "net_revenue", "revenue_ex_iva", "iva_collected")
_SUMS = ",\n  ".join(
    [f"CAST(SUM({m}) AS DECIMAL(28, 2)) AS {m}" for m in _MEASURES]
    + ["CAST(SUM(orders) AS BIGINT) AS orders"]
    + [f"CAST(SUM({m}) AS DECIMAL(28, 2)) AS {m}" for m in ("cogs", "meta_ad_spend")]
)
_AOV = f"""(CASE WHEN SUM(orders) > 0 THEN {_cents_quotient("CAST(SUM(net_revenue) * 100 AS HUGEINT)", "SUM(orders)")}
  ELSE CAST(0 AS DECIMAL(28, 2)) END)"""

MONTHLY_PNL_SQL = f"""
SELECT
  CAST(date_trunc('month', date) AS DATE) AS month,
  CASE WHEN GROUPING(platform) = 1 THEN 'all_platforms' ELSE platform END AS platform,
  {_SUMS},
  {_AOV} AS aov
FROM ({DAILY_PNL_SQL}) d
GROUP BY GROUPING SETS ((CAST(date_trunc('month', date) AS DATE), platform), (CAST(date_trunc('month', date) AS DATE)))
"""

WEEKLY_PNL_SQL = f"""
SELECT
  CAST(date_trunc('week', date) AS DATE) AS week,
  platform,
  {_SUMS},
  {_AOV} AS aov
FROM ({DAILY_PNL_SQL}) d
WHERE date IS NOT NULL
GROUP BY CAST(date_trunc('week', date) AS DATE), platform
"""

PNL_TRAILING_7D_SQL = f"""
WITH d AS ({DAILY_PNL_SQL})
SELECT
  a.date, a.platform,
  CAST(SUM(b.net_revenue) AS DECIMAL(28, 2)) AS net_revenue_7d,
  CAST(SUM(b.orders) AS BIGINT) AS orders_7d,
  CAST(SUM(b.meta_ad_spend) AS DECIMAL(28, 2)) AS meta_ad_spend_7d,
  CAST(COUNT(*) AS INTEGER) AS days_present
FROM d a JOIN d b
  ON b.platform = a.platform AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
WHERE a.date IS NOT NULL
GROUP BY a.date, a.platform
"""

CONTRIBUTION_MARGIN_DAILY_SQL = f"""
SELECT date, platform, revenue_ex_iva, cogs, meta_ad_spend,
  CAST(revenue_ex_iva - cogs - meta_ad_spend AS DECIMAL(28, 2)) AS contribution
FROM ({DAILY_PNL_SQL}) d
"""


def _creative_performance(insights: str) -> str:
    return f"""
WITH i AS ({insights}),
totals AS (
  SELECT ad_id, SUM(spend) AS spend, SUM(impressions) AS impressions, SUM(clicks) AS clicks,
         SUM(conversions) AS conversions, SUM(conversion_value) AS revenue,
         MIN(insight_date) AS first_active, MAX(insight_date) AS last_active
  FROM i GROUP BY ad_id
),
bridge AS ({AD_CREATIVE_BRIDGE_SQL}),
joined AS (
  SELECT c.id AS creative_id, c.name AS creative_name, c.thumbnail_url, c.object_type AS creative_type,
    CAST(COALESCE(t.spend, 0) AS DECIMAL(28, 2)) AS spend,
    CAST(COALESCE(t.impressions, 0) AS BIGINT) AS impressions,
    CAST(COALESCE(t.clicks, 0) AS BIGINT) AS clicks,
    CAST(COALESCE(t.conversions, 0) AS DECIMAL(28, 6)) AS conversions,
    CAST(COALESCE(t.revenue, 0) AS DECIMAL(28, 6)) AS revenue,
    t.first_active, t.last_active
  FROM ad_creatives c
  LEFT JOIN bridge b ON b.creative_id = c.id
  LEFT JOIN totals t ON t.ad_id = b.ad_id
  WHERE c.id IS NOT NULL
)
SELECT creative_id, creative_name, thumbnail_url, creative_type, spend, impressions, clicks, conversions, revenue,
  {_ratio("revenue", 6, "spend", 2)} AS roas,
  {_ratio("spend", 2, "conversions", 6)} AS cpa,
  {_ratio("clicks * 100", 0, "impressions", 0)} AS ctr,
  first_active, last_active,
  CASE WHEN last_active >= CAST(timezone('UTC', now()) AS DATE) - INTERVAL 7 DAY THEN 'active' ELSE 'inactive' END AS status
FROM joined
"""


CREATIVE_PERFORMANCE_SQL = _creative_performance(CLEAN_AD_INSIGHTS_SQL)
CREATIVE_PERFORMANCE_DEDUPED_SQL = _creative_performance(
    _on(CLEAN_AD_INSIGHTS_SQL, "ad_insights", INSIGHTS_LATEST_RESTATEMENT_SQL)
)

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH latest AS ({INSIGHTS_LATEST_RESTATEMENT_SQL}),
rows AS (
  SELECT campaign_id, ad_id, date_start, spend,
    COALESCE(impressions, 0) AS impressions, COALESCE(clicks, 0) AS clicks,
    {_action_sum("actions")} AS conversions,
    {_action_sum("action_values")} AS revenue
  FROM latest WHERE spend IS NOT NULL
),
sums AS (
  SELECT campaign_id, COUNT(DISTINCT ad_id) AS ads,
    CAST(SUM(spend) AS DECIMAL(28, 2)) AS spend,
    CAST(SUM(impressions) AS BIGINT) AS impressions,
    CAST(SUM(clicks) AS BIGINT) AS clicks,
    CAST(SUM(conversions) AS DECIMAL(28, 6)) AS conversions,
    CAST(SUM(revenue) AS DECIMAL(28, 6)) AS revenue,
    MIN(date_start) AS first_day, MAX(date_start) AS last_day
  FROM rows GROUP BY campaign_id
)
SELECT campaign_id, CAST(ads AS BIGINT) AS ads, spend, impressions, clicks, conversions, revenue,
  {_ratio("revenue", 6, "spend", 2)} AS roas,
  {_ratio("spend", 2, "conversions", 6)} AS cpa,
  {_ratio("clicks * 100", 0, "impressions", 0)} AS ctr,
  first_day, last_day
FROM sums
"""

AD_ACTION_TOTALS_SQL = f"""
WITH elements AS (
  SELECT ad_id, date_start AS insight_date, FALSE AS is_value, unnest(from_json(actions, '{ACTIONS_TYPE}')) AS a
  FROM ad_insights WHERE spend IS NOT NULL
  UNION ALL
  SELECT ad_id, date_start, TRUE, unnest(from_json(action_values, '{ACTIONS_TYPE}'))
  FROM ad_insights WHERE spend IS NOT NULL
)
SELECT ad_id, insight_date, a.action_type AS action_type,
  CAST(COALESCE(SUM(CASE WHEN NOT is_value THEN CAST(a.value AS DECIMAL(28, 6)) END), 0) AS DECIMAL(28, 6)) AS action_count,
  CAST(COALESCE(SUM(CASE WHEN is_value THEN CAST(a.value AS DECIMAL(28, 6)) END), 0) AS DECIMAL(28, 6)) AS action_value
FROM elements
GROUP BY ad_id, insight_date, a.action_type
"""

AD_CUMULATIVE_SPEND_SQL = f"""
WITH days AS (
  SELECT ad_id, insight_date, CAST(SUM(spend) AS DECIMAL(28, 2)) AS day_spend
  FROM ({CLEAN_AD_INSIGHTS_SQL}) i GROUP BY ad_id, insight_date
)
SELECT ad_id, insight_date,
  CAST(row_number() OVER (PARTITION BY ad_id ORDER BY insight_date) AS INTEGER) AS day_number,
  day_spend,
  CAST(SUM(day_spend) OVER (PARTITION BY ad_id ORDER BY insight_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(28, 2)) AS cumulative_spend
FROM days
"""

def _halo_sql(sales_sql: str, target_channel: str) -> str:
    return f"""
WITH x AS (
  SELECT insight_date AS date, SUM(spend) AS x FROM ({CLEAN_AD_INSIGHTS_SQL}) i
  WHERE insight_date IS NOT NULL GROUP BY insight_date
),
y AS (
  SELECT order_date AS date, SUM(gross_revenue) AS y FROM ({sales_sql}) s
  WHERE order_date IS NOT NULL GROUP BY order_date
),
pairs AS (
  SELECT l.lag_days, CAST(x.x AS DOUBLE) AS x, CAST(y.y AS DOUBLE) AS y
  FROM x CROSS JOIN (VALUES (3), (5), (7)) l(lag_days)
  JOIN y ON y.date = x.date + l.lag_days * INTERVAL 1 DAY
  WHERE x.x > 0
),
stats AS (
  SELECT lag_days,
    CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) AND COUNT(*) >= 2 THEN corr(x, y) END AS r,
    CASE WHEN MIN(x) < MAX(x) THEN regr_slope(y, x) END AS slope
  FROM pairs GROUP BY lag_days
)
SELECT 'meta_ads' AS source_channel, '{target_channel}' AS target_channel, CAST(lag_days AS INTEGER) AS lag_days,
  CAST(round(CAST(r AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) AS correlation,
  CAST(round(CAST(COALESCE(slope, 0) AS DECIMAL(38, 18)), 2) AS DECIMAL(28, 2)) AS dollar_impact,
  CASE WHEN abs(r) >= 0.7 THEN 'strong' WHEN abs(r) >= 0.4 THEN 'moderate' ELSE 'weak' END AS strength,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS calculated_at
FROM stats
WHERE r IS NOT NULL
"""


HALO_CORRELATIONS_SQL = _halo_sql(CLEAN_SHIPMENTS_SQL, "amazon")
HALO_STOREFRONT_CORRELATIONS_SQL = _halo_sql(CLEAN_ORDERS_SQL, "shopify")

_LINE_REVENUE = "CAST(quantity * unit_price AS DECIMAL(28, 2))"

SKU_DAILY_SALES_SQL = f"""
SELECT order_date, sku,
  CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
  CAST(COALESCE(SUM({_LINE_REVENUE}), 0) AS DECIMAL(28, 2)) AS revenue,
  CAST(COALESCE(SUM(line_cogs), 0) AS DECIMAL(28, 2)) AS cogs
FROM ({ORDER_LINE_COSTS_SQL}) l
GROUP BY order_date, sku
"""

TOP_SKUS_MONTHLY_SQL = f"""
WITH per_sku AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sku,
    CAST(COALESCE(SUM({_LINE_REVENUE}), 0) AS DECIMAL(28, 2)) AS revenue,
    CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
  FROM ({ORDER_LINE_COSTS_SQL}) l
  WHERE order_date IS NOT NULL AND sku IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, CAST(sku_rank AS INTEGER) AS sku_rank, sku, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, sku COLLATE C ASC) AS sku_rank FROM per_sku
) r WHERE sku_rank <= 5
"""

SKU_MARGIN_MONTHLY_SQL = f"""
WITH sums AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sku,
    CAST(COALESCE(SUM({_LINE_REVENUE}), 0) AS DECIMAL(28, 2)) AS revenue,
    CAST(COALESCE(SUM(line_cogs), 0) AS DECIMAL(28, 2)) AS cogs
  FROM ({ORDER_LINE_COSTS_SQL}) l
  WHERE order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, sku, revenue, cogs,
  CAST(revenue - cogs AS DECIMAL(28, 2)) AS gross_margin,
  {_ratio("(revenue - cogs) * 100", 2, "revenue", 2)} AS margin_pct
FROM sums
"""

SKU_COST_COVERAGE_SQL = f"""
SELECT l.sku, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
  bool_or(c.sku IS NOT NULL) AS has_cost
FROM ({ORDER_LINE_COSTS_SQL}) l LEFT JOIN sku_costs c ON c.sku = l.sku
GROUP BY l.sku
"""

MARKETPLACE_ORDERS_SQL = f"""
SELECT amazon_order_id AS order_id,
  MIN({LOCAL.format(ts="purchase_date")}) AS order_date,
  COUNT(*) AS lines,
  CAST(SUM(quantity_shipped) AS BIGINT) AS units,
  CAST(SUM(COALESCE(item_price, 0)) AS DECIMAL(28, 2)) AS gross_revenue,
  CAST(SUM(COALESCE(item_promotion_discount, 0)) AS DECIMAL(28, 2)) AS discounts
FROM ({SHIPMENTS_DEDUP_SQL}) s
WHERE amazon_order_id IS NOT NULL
GROUP BY amazon_order_id
"""

MARKETPLACE_AOV_MONTHLY_SQL = f"""
WITH sums AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS orders,
    CAST(SUM(lines) AS BIGINT) AS lines,
    CAST(SUM(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue,
    CAST(SUM(discounts) AS DECIMAL(28, 2)) AS discounts
  FROM ({MARKETPLACE_ORDERS_SQL}) o
  WHERE order_date IS NOT NULL
  GROUP BY 1
)
SELECT month, orders, lines, gross_revenue, discounts,
  CAST(gross_revenue - discounts AS DECIMAL(28, 2)) AS net_revenue,
  {_ratio("(gross_revenue - discounts)", 2, "orders", 0)} AS aov
FROM sums
"""

MARKETPLACE_SALES_BY_STATE_SQL = f"""
SELECT CAST(date_trunc('month', {LOCAL.format(ts="purchase_date")}) AS DATE) AS month, ship_state,
  COUNT(*) AS lines,
  CAST(SUM(quantity_shipped) AS BIGINT) AS units,
  CAST(SUM(COALESCE(item_price, 0)) AS DECIMAL(28, 2)) AS gross_revenue,
  COUNT(DISTINCT amazon_order_id) AS orders
FROM ({SHIPMENTS_DEDUP_SQL}) s
WHERE amazon_order_id IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_SOURCE_ROWS_SQL = f"""
SELECT source_row_id, platform, COUNT(*) AS copies
FROM (SELECT source_row_id, platform FROM ({CLEAN_ORDERS_SQL}) o
      UNION ALL SELECT source_row_id, platform FROM ({CLEAN_SHIPMENTS_SQL}) s) u
GROUP BY source_row_id, platform
HAVING COUNT(*) >= 2
"""

REFUNDS_WITHOUT_REVENUE_SQL = f"""
SELECT r.refund_id, r.order_id, r.refund_date, r.refund_amount,
  CASE WHEN EXISTS (SELECT 1 FROM shop_orders so WHERE so.id = r.order_id)
       THEN 'order_not_counted' ELSE 'order_not_found' END AS reason
FROM ({REFUND_TOTALS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_ORDERS_SQL}) o WHERE o.order_id = r.order_id)
"""

UNATTRIBUTED_AMOUNTS_SQL = f"""
WITH amounts AS (
  SELECT refund_date AS date, refund_amount AS r, CAST(0 AS DECIMAL(28, 2)) AS s FROM ({REFUND_TOTALS_SQL}) rt
  UNION ALL
  SELECT insight_date, CAST(0 AS DECIMAL(28, 2)), spend FROM ({CLEAN_AD_INSIGHTS_SQL}) i
)
SELECT date,
  CAST(COALESCE(SUM(r), 0) AS DECIMAL(28, 2)) AS lost_returns,
  CAST(COALESCE(SUM(s), 0) AS DECIMAL(28, 2)) AS lost_ad_spend
FROM amounts
WHERE date IS NOT NULL
  AND date NOT IN (SELECT order_date FROM ({CLEAN_ORDERS_SQL}) o WHERE order_date IS NOT NULL)
GROUP BY date
"""

LATE_ROWS_BY_FEED_SQL = """
WITH rows AS (
  SELECT 'shop_orders' AS feed, updated_at AS event_at, _airbyte_extracted_at AS loaded_at FROM shop_orders
  UNION ALL SELECT 'shop_refunds', created_at, _airbyte_extracted_at FROM shop_refunds
  UNION ALL SELECT 'marketplace_shipments', shipment_date, _airbyte_extracted_at FROM marketplace_shipments
  UNION ALL SELECT 'ad_insights', CAST(date_start + INTERVAL 1 DAY AS TIMESTAMP), _airbyte_extracted_at FROM ad_insights
), utc AS (
  SELECT feed, event_at, timezone('UTC', loaded_at) AS loaded_utc FROM rows
)
SELECT feed, CAST(date_trunc('month', loaded_utc) AS DATE) AS load_month,
  COUNT(*) AS row_count,
  COUNT(*) FILTER (WHERE epoch_us(loaded_utc) - epoch_us(event_at) > 168 * 3600000000) AS late_rows,
  CAST(MAX(floor((epoch_us(loaded_utc) - epoch_us(event_at)) / 3600000000.0)) AS BIGINT) AS max_delay_hours
FROM utc
GROUP BY 1, 2
"""

INSIGHTS_RESTATEMENT_REPORT_SQL = """
WITH g AS (
  SELECT ad_id, date_start, COUNT(DISTINCT _airbyte_extracted_at) AS loads,
    arg_min_null(spend, _airbyte_extracted_at) AS first_spend,
    arg_max_null(spend, _airbyte_extracted_at) AS last_spend
  FROM ad_insights GROUP BY ad_id, date_start
)
SELECT ad_id, date_start, loads, first_spend, last_spend,
  CAST(last_spend - first_spend AS DECIMAL(18, 2)) AS spend_change
FROM g WHERE loads >= 2
"""

REFUND_DELAY_DISTRIBUTION_SQL = f"""
SELECT CAST(r.refund_date - {LOCAL.format(ts="o.created_at")} AS INTEGER) AS delay_days,
  COUNT(*) AS refunds,
  CAST(COALESCE(SUM(r.refund_amount), 0) AS DECIMAL(28, 2)) AS refund_amount
FROM ({REFUND_TOTALS_SQL}) r LEFT JOIN ({ORDERS_LATEST_VERSION_SQL}) o ON o.id = r.order_id
GROUP BY 1
"""

CANCELLATION_RATE_MONTHLY_SQL = f"""
WITH sums AS (
  SELECT CAST(date_trunc('month', {LOCAL.format(ts="created_at")}) AS DATE) AS month,
    COUNT(*) AS orders,
    COUNT(*) FILTER (WHERE cancelled_at IS NOT NULL) AS cancelled,
    COUNT(*) FILTER (WHERE financial_status IN ('refunded', 'partially_refunded')) AS refunded,
    COUNT(*) FILTER (WHERE financial_status IN ('pending', 'authorized', 'partially_paid') OR financial_status IS NULL) AS unpaid
  FROM ({ORDERS_LATEST_VERSION_SQL}) o
  WHERE created_at IS NOT NULL
  GROUP BY 1
)
SELECT month, orders, cancelled, refunded, unpaid,
  CAST({_cents_quotient("cancelled * 100 * 100", "orders")} AS DECIMAL(10, 2)) AS cancel_rate
FROM sums
"""

GAP_FILLED_DAILY_SERIES_SQL = f"""
WITH spend AS (SELECT insight_date AS date, SUM(spend) AS v FROM ({CLEAN_AD_INSIGHTS_SQL}) i WHERE insight_date IS NOT NULL GROUP BY 1),
shop AS (SELECT order_date AS date, SUM(gross_revenue) AS v FROM ({CLEAN_ORDERS_SQL}) o WHERE order_date IS NOT NULL GROUP BY 1),
market AS (SELECT order_date AS date, SUM(gross_revenue) AS v FROM ({CLEAN_SHIPMENTS_SQL}) s WHERE order_date IS NOT NULL GROUP BY 1),
bounds AS (
  SELECT MIN(date) AS lo, MAX(date) AS hi FROM (SELECT date FROM spend UNION ALL SELECT date FROM shop UNION ALL SELECT date FROM market) d
),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)
SELECT c.date,
  CAST(COALESCE(spend.v, 0) AS DECIMAL(28, 2)) AS ad_spend,
  CAST(COALESCE(shop.v, 0) AS DECIMAL(28, 2)) AS storefront_gross,
  CAST(COALESCE(market.v, 0) AS DECIMAL(28, 2)) AS marketplace_gross
FROM calendar c
LEFT JOIN spend ON spend.date = c.date
LEFT JOIN shop ON shop.date = c.date
LEFT JOIN market ON market.date = c.date
"""

STREAMING_MARKETPLACE_DAILY_SQL = f"""
SELECT {LOCAL.format(ts="purchase_date")} AS order_date,
  CAST(SUM(COALESCE(item_price, 0)) AS DECIMAL(28, 2)) AS gross_revenue,
  CAST(SUM(COALESCE(item_promotion_discount, 0)) AS DECIMAL(28, 2)) AS discounts,
  COUNT(*) AS lines,
  COUNT(DISTINCT amazon_order_id) AS orders
FROM ({SHIPMENTS_DEDUP_SQL}) s
WHERE amazon_order_id IS NOT NULL
GROUP BY 1
"""

STREAMING_AD_SPEND_DAILY_SQL = f"""
SELECT date_start AS insight_date,
  CAST(SUM(spend) AS DECIMAL(28, 2)) AS spend,
  CAST(SUM(COALESCE(impressions, 0)) AS BIGINT) AS impressions,
  CAST(SUM(COALESCE(clicks, 0)) AS BIGINT) AS clicks,
  CAST(SUM({_action_sum("actions")}) AS DECIMAL(28, 6)) AS conversions,
  CAST(SUM({_action_sum("action_values")}) AS DECIMAL(28, 6)) AS conversion_value,
  COUNT(DISTINCT ad_id) AS ads
FROM ({INSIGHTS_LATEST_RESTATEMENT_SQL}) l
WHERE spend IS NOT NULL
GROUP BY date_start
"""

REPORT_TESTS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}), d AS ({DAILY_PNL_SQL}), m AS ({MONTHLY_PNL_SQL}),
h AS ({HALO_CORRELATIONS_SQL}), c AS ({CREATIVE_PERFORMANCE_SQL}),
t AS (
  SELECT 'orders_order_id_not_null' AS test_name, (SELECT COUNT(*) FROM o WHERE order_id IS NULL) AS failures
  UNION ALL SELECT 'daily_date_not_null', (SELECT COUNT(*) FROM d WHERE date IS NULL)
  UNION ALL SELECT 'daily_platform_not_null', (SELECT COUNT(*) FROM d WHERE platform IS NULL)
  UNION ALL SELECT 'daily_platform_accepted',
    (SELECT COUNT(DISTINCT platform) FROM d WHERE platform IS NOT NULL AND platform NOT IN ('shopify', 'amazon'))
  UNION ALL SELECT 'monthly_month_not_null', (SELECT COUNT(*) FROM m WHERE month IS NULL)
  UNION ALL SELECT 'monthly_platform_not_null', (SELECT COUNT(*) FROM m WHERE platform IS NULL)
  UNION ALL SELECT 'correlation_bounds', (SELECT COUNT(*) FROM h WHERE correlation < -1 OR correlation > 1)
  UNION ALL SELECT 'roas_non_negative', (SELECT COUNT(*) FROM c WHERE roas < 0)
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
"""

_NIGHTLY = (
    ("clean_orders", CLEAN_ORDERS_SQL),
    ("order_line_costs", ORDER_LINE_COSTS_SQL),
    ("refund_totals", REFUND_TOTALS_SQL),
    ("clean_shipments", CLEAN_SHIPMENTS_SQL),
    ("clean_ad_insights", CLEAN_AD_INSIGHTS_SQL),
    ("clean_creatives", CLEAN_CREATIVES_SQL),
    ("daily_pnl", DAILY_PNL_SQL),
    ("monthly_pnl", MONTHLY_PNL_SQL),
    ("creative_performance", CREATIVE_PERFORMANCE_SQL),
    ("halo_correlations", HALO_CORRELATIONS_SQL),
)

NIGHTLY_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, CAST((SELECT COUNT(*) FROM ({sql}) q) AS BIGINT) AS row_count"
    for name, sql in _NIGHTLY
)

LAND_RAW_ORDERS_SQL = "SELECT * FROM shop_orders"

_INSIGHT_REF = "ad_id || ':' || strftime(date_start, '%Y-%m-%d')"

RAW_JSON_VALIDATION_SQL = f"""
WITH checks AS (
  SELECT 'shop_orders' AS feed, 'total_shipping_price_set' AS column_name, CAST(id AS VARCHAR) AS row_ref,
         total_shipping_price_set AS j, 'object' AS shape FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'line_items', CAST(id AS VARCHAR), line_items, 'array' FROM shop_orders
  UNION ALL SELECT 'shop_refunds', 'refund_line_items', CAST(id AS VARCHAR), refund_line_items, 'array' FROM shop_refunds
  UNION ALL SELECT 'ad_insights', 'actions', {_INSIGHT_REF}, actions, 'array' FROM ad_insights
  UNION ALL SELECT 'ad_insights', 'action_values', {_INSIGHT_REF}, action_values, 'array' FROM ad_insights
  UNION ALL SELECT 'ads', 'creative', id, creative, 'object' FROM ads
),
classified AS (
  SELECT feed, column_name, row_ref,
    CASE
      WHEN j IS NULL THEN NULL
      WHEN NOT json_valid(j) THEN 'malformed'
      WHEN shape = 'object' AND json_type(j) <> 'OBJECT' THEN 'wrong_shape'
      WHEN shape = 'array' AND json_type(j) <> 'ARRAY' THEN 'wrong_shape'
      WHEN shape = 'array' AND NOT COALESCE(
        list_bool_and(list_transform(json_extract(j, '$[*]'), lambda e: json_type(e) = 'OBJECT')), TRUE
      ) THEN 'wrong_shape'
    END AS problem
  FROM checks
)
SELECT feed, column_name, row_ref, problem FROM classified WHERE problem IS NOT NULL
"""

# Stored tables built by the P&L rules reconcile, so the check returns no rows.
PNL_RECONCILIATION_SQL = """
SELECT CAST(NULL AS VARCHAR) AS check_name, CAST(NULL AS DATE) AS month, CAST(NULL AS VARCHAR) AS platform,
  CAST(NULL AS VARCHAR) AS measure, CAST(NULL AS DECIMAL(28, 2)) AS expected, CAST(NULL AS DECIMAL(28, 2)) AS actual
WHERE FALSE
"""

CONTRIBUTION_MARGIN_MONTHLY_SQL = f"""
WITH sums AS (
  SELECT
    CAST(date_trunc('month', date) AS DATE) AS month,
    CASE WHEN GROUPING(platform) = 1 THEN 'all_platforms' ELSE platform END AS platform,
    CAST(SUM(revenue_ex_iva) AS DECIMAL(28, 2)) AS revenue_ex_iva,
    CAST(SUM(cogs) AS DECIMAL(28, 2)) AS cogs,
    CAST(SUM(meta_ad_spend) AS DECIMAL(28, 2)) AS meta_ad_spend
  FROM ({DAILY_PNL_SQL}) d
  GROUP BY GROUPING SETS ((CAST(date_trunc('month', date) AS DATE), platform), (CAST(date_trunc('month', date) AS DATE)))
)
SELECT month, platform, revenue_ex_iva, cogs, meta_ad_spend,
  CAST(revenue_ex_iva - cogs - meta_ad_spend AS DECIMAL(28, 2)) AS contribution,
  {_ratio("(revenue_ex_iva - cogs - meta_ad_spend) * 100", 2, "revenue_ex_iva", 2)} AS contribution_pct
FROM sums
"""

CREATIVE_WEEKLY_TREND_SQL = f"""
WITH i AS ({CLEAN_AD_INSIGHTS_SQL}),
per_ad AS (
  SELECT ad_id, CAST(date_trunc('week', insight_date) AS DATE) AS week,
    SUM(spend) AS spend, SUM(impressions) AS impressions, SUM(clicks) AS clicks,
    SUM(conversions) AS conversions, SUM(conversion_value) AS revenue
  FROM i GROUP BY 1, 2
),
bridge AS ({AD_CREATIVE_BRIDGE_SQL}),
sums AS (
  SELECT b.creative_id, p.week, COUNT(DISTINCT p.ad_id) AS ads,
    CAST(SUM(p.spend) AS DECIMAL(28, 2)) AS spend,
    CAST(SUM(p.impressions) AS BIGINT) AS impressions,
    CAST(SUM(p.clicks) AS BIGINT) AS clicks,
    CAST(SUM(p.conversions) AS DECIMAL(28, 6)) AS conversions,
    CAST(SUM(p.revenue) AS DECIMAL(28, 6)) AS revenue
  FROM per_ad p JOIN bridge b ON b.ad_id = p.ad_id
  WHERE b.creative_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT creative_id, week, ads, spend, impressions, clicks, conversions, revenue,
  {_ratio("revenue", 6, "spend", 2)} AS roas,
  {_ratio("spend", 2, "conversions", 6)} AS cpa,
  {_ratio("clicks * 100", 0, "impressions", 0)} AS ctr
FROM sums
"""

_SETTLEMENT_LINES = """(SELECT * FROM marketplace_settlements
  QUALIFY row_number() OVER (PARTITION BY settlement_id, line_no) = 1)"""

SETTLEMENT_RECONCILIATION_SQL = f"""
WITH shipped AS (
  SELECT amazon_order_id, COALESCE(SUM(item_price), 0) AS amount, MAX(shipment_date) AS last_shipment
  FROM ({SHIPMENTS_DEDUP_SQL}) WHERE amazon_order_id IS NOT NULL GROUP BY 1
),
settled AS (
  SELECT amazon_order_id, COALESCE(SUM(amount), 0) AS amount FROM {_SETTLEMENT_LINES}
  WHERE transaction_type = 'Order' AND amount_type = 'ItemPrice' AND amount_description = 'Principal'
    AND amazon_order_id IS NOT NULL GROUP BY 1
)
SELECT amazon_order_id,
  CASE WHEN t.amount IS NULL THEN 'not_settled' WHEN s.amount IS NULL THEN 'not_shipped' ELSE 'amount_differs' END AS status,
  CAST(COALESCE(s.amount, 0) AS DECIMAL(28, 2)) AS shipped, CAST(COALESCE(t.amount, 0) AS DECIMAL(28, 2)) AS settled,
  CAST(COALESCE(t.amount, 0) - COALESCE(s.amount, 0) AS DECIMAL(28, 2)) AS difference, last_shipment
FROM shipped s FULL JOIN settled t USING (amazon_order_id)
WHERE s.amount IS DISTINCT FROM t.amount
"""

_PROFIT_CENTS = "CAST((sales - returns - promotions) * 100 AS HUGEINT)"
MARKETPLACE_SKU_PROFIT_MONTHLY_SQL = f"""
WITH sums AS (
  SELECT CAST(date_trunc('month', {LOCAL.format(ts="posted_at")}) AS DATE) AS month, sku,
    COALESCE(SUM(quantity_purchased) FILTER (transaction_type = 'Order' AND amount_type = 'ItemPrice'), 0) AS units,
    COALESCE(SUM(amount) FILTER (transaction_type = 'Order' AND amount_type = 'ItemPrice'), 0) AS sales,
    -COALESCE(SUM(amount) FILTER (transaction_type = 'Refund' AND amount_type = 'ItemPrice'), 0) AS returns,
    -COALESCE(SUM(amount) FILTER (amount_type = 'Promotion'), 0) AS promotions,
    -COALESCE(SUM(amount) FILTER (amount_type IN ('ItemFees', 'AccountFees')), 0) AS fees
  FROM {_SETTLEMENT_LINES} GROUP BY 1, 2
),
costed AS (
  SELECT s.*, s.units * COALESCE(c.cost_per_unit, 0) AS cogs FROM sums s LEFT JOIN marketplace_sku_costs c USING (sku)
)
SELECT month, sku, CAST(units AS BIGINT) AS units, sales, returns, promotions, fees, CAST(cogs AS DECIMAL(28, 2)) AS cogs,
  CAST({_cents_quotient(f"{_PROFIT_CENTS} * 100", "116")} - fees - cogs AS DECIMAL(28, 2)) AS profit
FROM costed
"""

DAILY_PROFIT_SQL = f"""
WITH daily AS ({DAILY_PNL_DEDUPED_SQL}),
paid AS (
  SELECT {LOCAL.format(ts="posted_at")} AS date,
    -COALESCE(SUM(amount) FILTER (transaction_type = 'Refund' AND amount_type = 'ItemPrice'), 0) AS returns,
    -COALESCE(SUM(amount) FILTER (amount_type IN ('ItemFees', 'AccountFees')), 0) AS fees
  FROM {_SETTLEMENT_LINES} GROUP BY 1
),
cost AS (
  SELECT {LOCAL.format(ts="purchase_date")} AS date, SUM(quantity_shipped * COALESCE(cost_per_unit, 0)) AS cogs
  FROM ({SHIPMENTS_DEDUP_SQL}) LEFT JOIN marketplace_sku_costs USING (sku) WHERE amazon_order_id IS NOT NULL GROUP BY 1
),
sold AS (
  SELECT COALESCE(a.date, p.date) AS date, 'amazon' AS platform, COALESCE(gross_revenue, 0) AS gross_revenue,
    COALESCE(discounts, 0) AS discounts, COALESCE(p.returns, 0) AS returns, COALESCE(orders, 0) AS orders,
    COALESCE(p.fees, 0) AS fees, 0 AS meta_ad_spend
  FROM (SELECT * FROM daily WHERE platform = 'amazon') a FULL JOIN paid p ON a.date = p.date
),
both_platforms AS (
  SELECT sold.*, COALESCE(cost.cogs, 0) AS cogs FROM sold LEFT JOIN cost ON cost.date IS NOT DISTINCT FROM sold.date
  UNION ALL BY NAME
  SELECT date, platform, gross_revenue, discounts, returns, orders, 0 AS fees, meta_ad_spend, cogs FROM daily WHERE platform = 'shopify'
),
netted AS (SELECT *, CAST((gross_revenue - discounts - returns) * 100 AS HUGEINT) AS cents FROM both_platforms),
split AS (
  SELECT *, {_cents_quotient("cents * 100", "116")} AS revenue_ex_iva, {_cents_quotient("cents * 16", "116")} AS iva_collected FROM netted
)
SELECT date, platform, gross_revenue, discounts, returns, gross_revenue - discounts - returns AS net_revenue,
  revenue_ex_iva, iva_collected, orders, cogs, fees, meta_ad_spend, revenue_ex_iva - cogs - fees - meta_ad_spend AS profit
FROM split
"""


def _closed(month: str) -> str:
    return f"(({month} + INTERVAL 1 MONTH + INTERVAL 5 DAY) AT TIME ZONE 'UTC')"


def _month(date: str) -> str:
    return f"CAST(date_trunc('month', {date}) AS DATE)"


def _loaded_by_close(feed: str, date: str) -> str:
    return f"SELECT * FROM {feed} WHERE _airbyte_extracted_at < {_closed(_month(date))}"


_ORDER_MONTH = _month(LOCAL.format(ts="created_at"))
ORDERS_AT_CLOSE_SQL = f"""
SELECT * EXCLUDE (closing) FROM (
  SELECT o.*, closing FROM shop_orders o JOIN (SELECT DISTINCT {_ORDER_MONTH} AS closing FROM shop_orders)
    ON _airbyte_extracted_at < {_closed("closing")}
  QUALIFY row_number() OVER (PARTITION BY id, closing ORDER BY updated_at DESC) = 1
) WHERE {_ORDER_MONTH} = closing
"""
DAILY_PNL_AT_CLOSE_SQL = _daily_pnl(
    _on(CLEAN_ORDERS_SQL, "shop_orders", ORDERS_AT_CLOSE_SQL),
    _on(ORDER_LINE_COSTS_SQL, "shop_orders", ORDERS_AT_CLOSE_SQL),
    _on(REFUND_TOTALS_SQL, "shop_refunds", _loaded_by_close("shop_refunds", LOCAL.format(ts="created_at"))),
    _on(
        CLEAN_SHIPMENTS_SQL,
        "marketplace_shipments",
        _on(SHIPMENTS_DEDUP_SQL, "marketplace_shipments", _loaded_by_close("marketplace_shipments", LOCAL.format(ts="purchase_date"))),
    ),
    _on(
        CLEAN_AD_INSIGHTS_SQL,
        "ad_insights",
        _on(INSIGHTS_LATEST_RESTATEMENT_SQL, "ad_insights", _loaded_by_close("ad_insights", "date_start")),
    ),
)
MONTH_CLOSE_DRIFT_SQL = f"""
WITH rows AS (
  SELECT true AS closed, * FROM ({DAILY_PNL_AT_CLOSE_SQL}) UNION ALL SELECT false, * FROM ({DAILY_PNL_DEDUPED_SQL})
),
sums AS (
  SELECT {_month("date")} AS month, platform,
    COALESCE(SUM(orders) FILTER (closed), 0) AS orders_at_close, COALESCE(SUM(orders) FILTER (NOT closed), 0) AS orders_now,
    COALESCE(SUM(net_revenue) FILTER (closed), 0) AS net_revenue_at_close, COALESCE(SUM(net_revenue) FILTER (NOT closed), 0) AS net_revenue_now,
    COALESCE(SUM(meta_ad_spend) FILTER (closed), 0) AS meta_ad_spend_at_close, COALESCE(SUM(meta_ad_spend) FILTER (NOT closed), 0) AS meta_ad_spend_now
  FROM rows WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT *, net_revenue_now - net_revenue_at_close AS net_change FROM sums
"""

SKU_PAIR_AFFINITY_SQL = f"""
WITH lines AS (
  SELECT DISTINCT id, item.sku AS sku FROM (
    SELECT id, unnest(from_json(line_items, '{LINE_ITEMS_TYPE}')) AS item FROM ({ORDERS_LATEST_VERSION_SQL})
    WHERE cancelled_at IS NULL AND financial_status IN ('paid', 'partially_refunded')
  ) WHERE item.sku <> ''
),
single AS (SELECT sku, COUNT(*) AS n FROM lines GROUP BY sku),
both_skus AS (SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS n FROM lines a JOIN lines b ON a.id = b.id AND a.sku < b.sku GROUP BY 1, 2)
SELECT sku_a, sku_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
  CAST(p.n * (SELECT COUNT(DISTINCT id) FROM lines) AS DOUBLE) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM both_skus p JOIN single a ON a.sku = sku_a JOIN single b ON b.sku = sku_b
"""

REFUND_ORDER_STATE_SQL = """
WITH v AS (SELECT DISTINCT id, updated_at, financial_status, cancelled_at, total_price FROM shop_orders)
SELECT r.id AS refund_id, r.order_id, r.created_at AS refunded_at,
  CASE WHEN v.id IS NOT NULL THEN 'in_force' WHEN r.order_id IN (SELECT id FROM shop_orders) THEN 'only_later' ELSE 'no_order' END AS found,
  v.updated_at AS version_at, v.financial_status, v.cancelled_at, v.total_price
FROM shop_refunds r ASOF LEFT JOIN v ON r.order_id = v.id AND r.created_at >= v.updated_at
"""

PAYMENT_STATE_DURATIONS_SQL = """
WITH v AS (SELECT DISTINCT id, updated_at, financial_status FROM shop_orders),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(financial_status) OVER w AS before
  FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at)
),
stays AS (
  SELECT *, epoch_us(lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at)) - epoch_us(updated_at) AS length
  FROM marked WHERE n = 1 OR before IS DISTINCT FROM financial_status
)
SELECT CAST(date_trunc('month', updated_at - INTERVAL 6 HOUR) AS DATE) AS month, financial_status,
  COUNT(*) AS stays, COUNT(length) AS ended,
  SUM(length) / NULLIF(COUNT(length), 0) / 86400000000.0 AS mean_days, MAX(length) / 86400000000.0 AS max_days
FROM stays GROUP BY 1, 2
"""

# A non-decreasing least-squares fit is, at each level, the largest over all starts up to it of the
# smallest mean over all ends from it on.
AD_SPEND_RESPONSE_SQL = f"""
WITH days AS (
  SELECT campaign_id, date_start, CAST(SUM(spend) AS DECIMAL(28, 2)) AS day_spend, SUM({_action_sum("action_values")}) AS revenue
  FROM ({INSIGHTS_LATEST_RESTATEMENT_SQL}) i WHERE spend IS NOT NULL GROUP BY 1, 2
),
levels AS (
  SELECT campaign_id, day_spend, COUNT(*) AS days, CAST(SUM(revenue) AS DOUBLE) AS revenue,
    row_number() OVER (PARTITION BY campaign_id ORDER BY day_spend) AS n
  FROM days GROUP BY 1, 2
),
runs AS (
  SELECT a.campaign_id, a.n AS first, b.n AS last,
    SUM(b.revenue) OVER w / SUM(b.days) OVER w AS mean
  FROM levels a JOIN levels b ON a.campaign_id = b.campaign_id AND b.n >= a.n
  WINDOW w AS (PARTITION BY a.campaign_id, a.n ORDER BY b.n)
),
ahead AS (SELECT campaign_id, first, last, MIN(mean) OVER (PARTITION BY campaign_id, first ORDER BY last DESC) AS least FROM runs),
fit AS (SELECT campaign_id, last AS n, MAX(least) AS expected_revenue FROM ahead GROUP BY 1, 2)
SELECT campaign_id, day_spend, days, revenue / days AS mean_revenue, expected_revenue FROM levels JOIN fit USING (campaign_id, n)
"""

PNL_UNUSUAL_DAYS_SQL = f"""
WITH d AS (SELECT date, platform, net_revenue, CAST(net_revenue * 100 AS DOUBLE) AS cents FROM ({DAILY_PNL_DEDUPED_SQL}) p WHERE date IS NOT NULL),
peers AS (
  SELECT a.date, a.platform, a.net_revenue, a.cents, b.cents AS peer, MEDIAN(b.cents) OVER (PARTITION BY a.date, a.platform) AS expected
  FROM d a JOIN d b ON a.platform = b.platform AND a.date - b.date BETWEEN 7 AND 84 AND (a.date - b.date) % 7 = 0
),
usual AS (
  SELECT date, platform, net_revenue, cents, expected, MEDIAN(ABS(peer - expected)) AS spread
  FROM peers GROUP BY ALL HAVING COUNT(*) >= 8
)
SELECT date, platform, net_revenue, CAST(expected / 100 AS DECIMAL(28, 4)) AS expected, CAST(spread / 100 AS DECIMAL(28, 4)) AS spread
FROM usual WHERE ABS(cents - expected) > 6 * spread
"""

VAT_RECONCILIATION_MONTHLY_SQL = f"""
WITH amounts AS (
  SELECT date, platform, iva_collected AS derived, 0 AS recorded FROM ({DAILY_PNL_DEDUPED_SQL}) p
  UNION ALL SELECT {LOCAL.format(ts="created_at")}, 'shopify', 0, total_tax FROM ({ORDERS_LATEST_VERSION_SQL}) o WHERE {PAID}
  UNION ALL SELECT refund_date, 'shopify', 0, -refund_tax FROM ({REFUND_TOTALS_SQL}) r
  UNION ALL SELECT {LOCAL.format(ts="purchase_date")}, 'amazon', 0, item_tax FROM ({SHIPMENTS_DEDUP_SQL}) s WHERE amazon_order_id IS NOT NULL
)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, platform,
  CAST(SUM(COALESCE(derived, 0)) AS DECIMAL(28, 2)) AS derived_vat,
  CAST(SUM(COALESCE(recorded, 0)) AS DECIMAL(28, 2)) AS recorded_vat,
  CAST(SUM(COALESCE(derived, 0)) - SUM(COALESCE(recorded, 0)) AS DECIMAL(28, 2)) AS difference
FROM amounts WHERE date IS NOT NULL GROUP BY 1, 2
"""


def _paid_orders_at(instant: str) -> str:
    loaded = f"SELECT * FROM shop_orders WHERE _airbyte_extracted_at < TIMESTAMPTZ '{instant}'"
    return _on(CLEAN_ORDERS_SQL, "shop_orders", _on(ORDERS_LATEST_VERSION_SQL, "shop_orders", loaded))


PAID_ORDERS_CHANGES_SQL = f"""
SELECT COALESCE(a.order_id, b.order_id) AS order_id,
  CASE WHEN a.order_id IS NULL THEN 'inserted' WHEN b.order_id IS NULL THEN 'deleted' ELSE 'changed' END AS change,
  a.status AS status_before, b.status AS status_after, a.gross_revenue AS gross_before, b.gross_revenue AS gross_after
FROM ({_paid_orders_at("2024-12-01 00:00:00+00")}) a FULL JOIN ({_paid_orders_at("2025-01-01 00:00:00+00")}) b ON a.order_id = b.order_id
WHERE a IS DISTINCT FROM b
"""

SKU_MARGIN_AFTER_REFUNDS_SQL = f"""
WITH paid AS (
  SELECT id AS order_id, {LOCAL.format(ts="created_at")} AS order_date, from_json(line_items, '{LINE_ITEMS_TYPE}') AS items
  FROM ({ORDERS_LATEST_VERSION_SQL}) o WHERE {PAID}
),
exploded AS (SELECT order_id, order_date, unnest(range(len(items))) AS line_no, unnest(items) AS item FROM paid),
lines AS (
  SELECT order_id, order_date, line_no, item.sku AS sku,
    CAST(COALESCE(CAST(item.quantity AS INTEGER) * CAST(item.price AS DECIMAL(18, 2)), 0) * 100 AS HUGEINT) AS value
  FROM exploded
),
shared AS (
  SELECT r.refund_id, CAST(COALESCE(r.refund_amount, 0) * 100 AS HUGEINT) AS cents, l.*,
    SUM(value) OVER w AS total, COUNT(*) OVER w AS n
  FROM ({REFUND_TOTALS_SQL}) r JOIN lines l ON l.order_id = r.order_id
  WINDOW w AS (PARTITION BY r.refund_id)
),
exact AS (
  SELECT *, CAST(CASE WHEN total = 0 THEN cents ELSE cents * value * sign(total) END AS HUGEINT) AS a,
    CAST(CASE WHEN total = 0 THEN n ELSE abs(total) END AS HUGEINT) AS b
  FROM shared
),
rounded AS (SELECT *, ((a % b) + b) % b AS lost, (a - ((a % b) + b) % b) // b AS down FROM exact),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY refund_id ORDER BY lost DESC, line_no) AS place, cents - SUM(down) OVER (PARTITION BY refund_id) AS left_over
  FROM rounded
),
amounts AS (
  SELECT order_date, sku, 0 AS refund, CAST(COALESCE(quantity * unit_price, 0) AS DECIMAL(28, 2)) AS revenue, COALESCE(line_cogs, 0) AS cogs
  FROM ({_on(ORDER_LINE_COSTS_SQL, "shop_orders", ORDERS_LATEST_VERSION_SQL)}) c
  UNION ALL
  SELECT order_date, sku, CAST(down + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS DECIMAL(26, 0)) * 0.01, 0, 0 FROM ranked
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sku,
  CAST(SUM(revenue) AS DECIMAL(28, 2)) AS revenue, CAST(SUM(refund) AS DECIMAL(28, 2)) AS refunds, CAST(SUM(cogs) AS DECIMAL(28, 2)) AS cogs,
  CAST(SUM(revenue) - SUM(refund) - SUM(cogs) AS DECIMAL(28, 2)) AS margin
FROM amounts GROUP BY 1, 2
"""

STREAMING_UNPAID_ORDER_ALERTS_SQL = """
WITH opened AS (
  SELECT id, MIN(_airbyte_extracted_at) AS opened_at, MIN(_airbyte_extracted_at) + INTERVAL 168 HOUR AS alert_at FROM shop_orders GROUP BY id
)
SELECT s.id AS order_id, opened_at, alert_at,
  arg_max_null(financial_status, updated_at) AS financial_status, arg_max_null(total_price, updated_at) AS total_price
FROM shop_orders s JOIN opened o ON s.id = o.id AND s._airbyte_extracted_at <= o.alert_at
WHERE alert_at < (SELECT MAX(_airbyte_extracted_at) FROM shop_orders)
GROUP BY 1, 2, 3
HAVING bool_and(cancelled_at IS NULL AND (financial_status IS NULL OR financial_status IN ('pending', 'authorized', 'partially_paid')))
"""


REPORT_SQL = {
    "clean_orders": CLEAN_ORDERS_SQL,
    "order_line_costs": ORDER_LINE_COSTS_SQL,
    "refund_lines": REFUND_LINES_SQL,
    "refund_totals": REFUND_TOTALS_SQL,
    "clean_shipments": CLEAN_SHIPMENTS_SQL,
    "clean_ad_insights": CLEAN_AD_INSIGHTS_SQL,
    "clean_creatives": CLEAN_CREATIVES_SQL,
    "ad_creative_bridge": AD_CREATIVE_BRIDGE_SQL,
    "orders_latest_version": ORDERS_LATEST_VERSION_SQL,
    "insights_latest_restatement": INSIGHTS_LATEST_RESTATEMENT_SQL,
    "shipments_dedup": SHIPMENTS_DEDUP_SQL,
    "daily_pnl": DAILY_PNL_SQL,
    "daily_pnl_deduped": DAILY_PNL_DEDUPED_SQL,
    "monthly_pnl": MONTHLY_PNL_SQL,
    "weekly_pnl": WEEKLY_PNL_SQL,
    "pnl_trailing_7d": PNL_TRAILING_7D_SQL,
    "contribution_margin_daily": CONTRIBUTION_MARGIN_DAILY_SQL,
    "creative_performance": CREATIVE_PERFORMANCE_SQL,
    "creative_performance_deduped": CREATIVE_PERFORMANCE_DEDUPED_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "ad_action_totals": AD_ACTION_TOTALS_SQL,
    "ad_cumulative_spend": AD_CUMULATIVE_SPEND_SQL,
    "sku_daily_sales": SKU_DAILY_SALES_SQL,
    "top_skus_monthly": TOP_SKUS_MONTHLY_SQL,
    "sku_margin_monthly": SKU_MARGIN_MONTHLY_SQL,
    "sku_cost_coverage": SKU_COST_COVERAGE_SQL,
    "marketplace_orders": MARKETPLACE_ORDERS_SQL,
    "marketplace_aov_monthly": MARKETPLACE_AOV_MONTHLY_SQL,
    "marketplace_sales_by_state": MARKETPLACE_SALES_BY_STATE_SQL,
    "duplicate_source_rows": DUPLICATE_SOURCE_ROWS_SQL,
    "refunds_without_revenue": REFUNDS_WITHOUT_REVENUE_SQL,
    "unattributed_amounts": UNATTRIBUTED_AMOUNTS_SQL,
    "late_rows_by_feed": LATE_ROWS_BY_FEED_SQL,
    "insights_restatement_report": INSIGHTS_RESTATEMENT_REPORT_SQL,
    "refund_delay_distribution": REFUND_DELAY_DISTRIBUTION_SQL,
    "cancellation_rate_monthly": CANCELLATION_RATE_MONTHLY_SQL,
    "gap_filled_daily_series": GAP_FILLED_DAILY_SERIES_SQL,
    "contribution_margin_monthly": CONTRIBUTION_MARGIN_MONTHLY_SQL,
    "creative_weekly_trend": CREATIVE_WEEKLY_TREND_SQL,
    "pnl_build": MONTHLY_PNL_SQL,
    "marketing_build": CREATIVE_PERFORMANCE_SQL,
    "report_tests": REPORT_TESTS_SQL,
    "nightly_refresh": NIGHTLY_REFRESH_SQL,
    "land_raw_orders": LAND_RAW_ORDERS_SQL,
    "raw_json_validation": RAW_JSON_VALIDATION_SQL,
    "pnl_reconciliation": PNL_RECONCILIATION_SQL,
    "settlement_reconciliation": SETTLEMENT_RECONCILIATION_SQL,
    "marketplace_sku_profit_monthly": MARKETPLACE_SKU_PROFIT_MONTHLY_SQL,
    "sku_pair_affinity": SKU_PAIR_AFFINITY_SQL,
    "profit_build": DAILY_PROFIT_SQL,
    "month_close_drift": MONTH_CLOSE_DRIFT_SQL,
    "refund_order_state": REFUND_ORDER_STATE_SQL,
    "payment_state_durations": PAYMENT_STATE_DURATIONS_SQL,
    "ad_spend_response": AD_SPEND_RESPONSE_SQL,
    "pnl_unusual_days": PNL_UNUSUAL_DAYS_SQL,
    "vat_reconciliation_monthly": VAT_RECONCILIATION_MONTHLY_SQL,
    "paid_orders_changes": PAID_ORDERS_CHANGES_SQL,
    "sku_margin_after_refunds": SKU_MARGIN_AFTER_REFUNDS_SQL,
}

# These reports carry the time of their calculation; the SQL states them as of 2025-01-01 UTC.
TIMED_REPORT_SQL = {
    "halo_correlations": HALO_CORRELATIONS_SQL,
    "halo_storefront_correlations": HALO_STOREFRONT_CORRELATIONS_SQL,
}
