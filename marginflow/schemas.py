"""Declared schemas of the raw feeds, of the JSON documents inside them, and money types.

Raw feeds are read with these schemas so that a changed upstream file fails loudly
instead of silently re-typing a column. JSON leaves are parsed as strings and cast
afterwards, so that a quantity written as ``3`` or ``"3"`` reads the same.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
RATE = T.DecimalType(18, 6)
RATE_SUM = T.DecimalType(28, 6)


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


S, L, I, TS, TSZ, D, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampNTZType(),
    T.TimestampType(),
    T.DateType(),
    T.BooleanType(),
)

SHOP_ORDERS = _fields(
    ("id", L), ("order_number", L), ("name", S),
    ("created_at", TS), ("updated_at", TS), ("cancelled_at", TS),
    ("cancel_reason", S), ("financial_status", S), ("fulfillment_status", S), ("currency", S),
    ("subtotal_price", MONEY), ("total_discounts", MONEY), ("total_tax", MONEY), ("total_price", MONEY),
    ("total_shipping_price_set", S), ("line_items", S), ("source_name", S), ("tags", S),
    ("_airbyte_extracted_at", TSZ),
)

SHOP_REFUNDS = _fields(
    ("id", L), ("order_id", L), ("created_at", TS), ("processed_at", TS),
    ("note", S), ("restock", B), ("refund_line_items", S), ("_airbyte_extracted_at", TSZ),
)

MARKETPLACE_SHIPMENTS = _fields(
    ("amazon_order_id", S), ("amazon_order_item_id", S), ("merchant_order_id", S),
    ("shipment_id", S), ("shipment_item_id", S), ("sku", S), ("product_name", S),
    ("quantity_shipped", I), ("currency", S),
    ("item_price", MONEY), ("item_tax", MONEY), ("shipping_price", MONEY),
    ("item_promotion_discount", MONEY), ("ship_promotion_discount", MONEY),
    ("purchase_date", TS), ("shipment_date", TS),
    ("ship_city", S), ("ship_state", S), ("ship_postal_code", S),
    ("fulfillment_center_id", S), ("sales_channel", S), ("_airbyte_extracted_at", TSZ),
)

AD_INSIGHTS = _fields(
    ("account_id", S), ("campaign_id", S), ("adset_id", S), ("ad_id", S), ("ad_name", S),
    ("date_start", D), ("date_stop", D), ("spend", MONEY),
    ("impressions", I), ("clicks", I), ("reach", I),
    ("cpm", RATE), ("cpc", RATE), ("ctr", RATE),
    ("actions", S), ("action_values", S), ("_airbyte_extracted_at", TSZ),
)

ADS = _fields(
    ("id", S), ("name", S), ("adset_id", S), ("campaign_id", S), ("status", S), ("creative", S),
    ("created_time", TSZ), ("updated_time", TSZ), ("_airbyte_extracted_at", TSZ),
)

AD_CREATIVES = _fields(
    ("id", S), ("name", S), ("thumbnail_url", S), ("object_type", S), ("body", S),
    ("title", S), ("call_to_action_type", S), ("_airbyte_extracted_at", TSZ),
)

SKU_COSTS = _fields(("sku", S), ("cost_per_unit", MONEY))

MARKETPLACE_SETTLEMENTS = _fields(
    ("settlement_id", L), ("line_no", I), ("transaction_type", S), ("amount_type", S),
    ("amount_description", S), ("amount", MONEY), ("currency", S), ("amazon_order_id", S), ("sku", S),
    ("quantity_purchased", I), ("posted_at", TS), ("_airbyte_extracted_at", TSZ),
)

AD_SPEND_PLAN = _fields(("plan_id", L), ("campaign_id", S), ("plan_date", D), ("planned_spend", MONEY))

RAW_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "shop_refunds": SHOP_REFUNDS,
    "marketplace_shipments": MARKETPLACE_SHIPMENTS,
    "ad_insights": AD_INSIGHTS,
    "ads": ADS,
    "ad_creatives": AD_CREATIVES,
    "sku_costs": SKU_COSTS,
    "marketplace_settlements": MARKETPLACE_SETTLEMENTS,
    "marketplace_sku_costs": SKU_COSTS,
    "ad_spend_plan": AD_SPEND_PLAN,
}

# JSON documents, leaves read as text.
SHIPPING_SET_JSON = _fields(("shop_money", _fields(("amount", S))))
LINE_ITEMS_JSON = T.ArrayType(
    _fields(("title", S), ("sku", S), ("quantity", S), ("price", S))
)
REFUND_LINES_JSON = T.ArrayType(
    _fields(
        ("line_item_id", S), ("subtotal", S), ("total_tax", S), ("quantity", S), ("restock_type", S)
    )
)
ACTIONS_JSON = T.ArrayType(_fields(("action_type", S), ("value", S)))
CREATIVE_REF_JSON = _fields(("id", S))
