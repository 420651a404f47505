"""Schemas for all inputs. Source numbers and timestamps arrive as unvalidated strings."""

LINE_ITEMS_SCHEMA = """array<struct<
    product_id: {id}, variant_id: {id}, title: string, quantity: string, price: string>>"""

REFUNDS_SCHEMA = """array<struct<
    id: {id}, processed_at: string, created_on: string, total_price: string, amount: string,
    refund_amount: string, subtotal: string, total: string,
    refund_line_items: array<struct<
        subtotal: string, quantity: string, line_item: struct<price: string>, total: string,
        line_price: string, total_price: string, amount: string>>>>"""

# `{id}` is bigint in stored tables and string in raw pages, where IDs may be quoted or unquoted.
ORDER_SCHEMA = f"""id {{id}}, name string, order_number string, created_on string, cancelled_on string,
    source_name string, tags string, note string, status string, financial_status string,
    total_line_items_price string, total_discounts string, total_price string,
    line_items {LINE_ITEMS_SCHEMA}, shipping_lines array<struct<price: string>>, refunds {REFUNDS_SCHEMA}"""

PRODUCT_SCHEMA = (
    "id {id}, name string, variants array<struct<id: {id}, sku: string, type: string>>"
)

AD_INSIGHT_SCHEMA = """ad_id string, ad_name string, adset_id string, adset_name string,
    campaign_id string, campaign_name string, date_start string, spend string, impressions string,
    clicks string, actions array<struct<action_type: string, value: string>>"""

_INGESTION_FIELDS = "seq bigint, fetched_at timestamp"
_SHEET_ROW_FIELDS = "file_name string, modified_at timestamp, row_no bigint"
_FILE_SCHEMA = "path string, modified_at timestamp, content binary"

INPUT_SCHEMAS = {
    "order_feed": f"{_INGESTION_FIELDS}, {ORDER_SCHEMA.format(id='bigint')}",
    "product_feed": f"{_INGESTION_FIELDS}, {PRODUCT_SCHEMA.format(id='bigint')}",
    "ad_insights": f"{_INGESTION_FIELDS}, {AD_INSIGHT_SCHEMA}",
    "api_pages": f"{_INGESTION_FIELDS}, endpoint string, body string",
    "cost_rows": f"{_SHEET_ROW_FIELDS}, sku string, unit_cost string",
    "combo_rows": f"""{_SHEET_ROW_FIELDS}, combo_alias string, combo_sku string, combo_name string,
        component_sku string, qty_per string""",
    "cost_overrides": "row_no bigint, sku string, unit_cost string",
    "expense_rows": """file_name string, row_no bigint, recorded_on string, document_code string,
        fee_name string, amount string, source string, reference string""",
    "workbook_files": _FILE_SCHEMA,
    "ad_report_files": _FILE_SCHEMA,
    "control_totals": """branch_id bigint, report_date date, order_count bigint,
        item_revenue decimal(18,4), discount decimal(18,4), refund_value decimal(18,4),
        net_revenue decimal(18,4), shipping_fee decimal(18,4), total_revenue decimal(18,4)""",
    "ad_rules": """rule_set string, cpc_max double, cpa_max double, ctr_min double,
        spend_no_result_threshold double""",
}
