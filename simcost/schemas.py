"""Input table schemas. Device and SIM identifiers are strings to preserve leading zeros."""

from simcost.suppliers import AERIS_LAYOUT, ESEYE_LAYOUT, VODAFONE_LAYOUT, WL_LAYOUT

REGISTRY_SCHEMAS = {
    "products": "product_imei string, imsi string, iccid string, product_type_id bigint",
    "product_states": (
        "state_id bigint, product_imei string, current_state_type bigint, created_at timestamp_ntz"
    ),
    "product_entity_linker": (
        "product_imei string, entity_id bigint, "
        "date_added timestamp_ntz, date_removed timestamp_ntz"
    ),
    "part_product_linker": "part_id bigint, product_imei string",
    "part_records": "part_id bigint, part_type_id bigint",
    "registry_names": "ref_table string, ref_id bigint, ref_name string, part_type_category int",
}

TABLE_SCHEMAS = {
    **REGISTRY_SCHEMAS,
    "api_responses": (
        "response_id bigint, supplier string, endpoint string, invref string, "
        "fetched_at timestamp_ntz, body string"
    ),
    "wl_lines": f"line_id bigint, supplier string, invoice_month date, {WL_LAYOUT.ddl}",
    "aeris_lines": f"line_id bigint, invoice_month date, {AERIS_LAYOUT.ddl}",
    "eseye_lines": f"line_id bigint, invoice_month date, {ESEYE_LAYOUT.ddl}",
    "vodafone_lines": f"line_id bigint, invoice_month date, {VODAFONE_LAYOUT.ddl}",
    "invoice_inbox": "file_path string, line_no bigint, line_text string",
    "vodafone_volumes": "line_id bigint, data_mb decimal(18,6), messages bigint",
    "tariff_offers": (
        "offer_id bigint, supplier string, offer_month date, offer_name string, fee decimal(18,6), "
        "allowance_mb decimal(18,6), per_mb decimal(18,6), per_sms decimal(18,6), pooled boolean"
    ),
}
