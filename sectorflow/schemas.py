"""Schemas, key columns and labels shared by all jobs. Classification codes are always strings."""

# Trade directions, spelled as in the customs source data.
IMPORTS = "Imports"
EXPORTS = "Exports"
REEXPORTS = "Rexports"

# Partner labels for all partners and for an aggregated group of named partners.
WORLD = "WORLD"
PARTNER_GROUP = "AGG_COUNTRY"

# The end-use category whose imports are exempt from tariffs.
INTERMEDIATE = "Intermediate"

# Placeholder used in reports when a product has no sector or category.
UNASSIGNED = "(none)"

PARTNER_KEY = ("indicator", "year", "partner_name")
TRADE_KEY = (*PARTNER_KEY, "product_code")
SECTOR_KEY = (*PARTNER_KEY, "sam")
SCHEDULE_KEY = ("indicator", "partner_name", "product_code")
SCHEDULE_COLUMNS = (*SCHEDULE_KEY, "value")
SECTOR_COLUMNS = (*SECTOR_KEY, "trade_value", "tariff")

# The five string fields of a raw customs line: direction, year, partner, code and amount.
LINE_FIELDS = ("trd_desc_en", "trd_yr", "country_desc_en", "commodity_code", "value_sr")
LINE_FIELDS_DDL = ", ".join(f"{name} string" for name in LINE_FIELDS)

CUSTOMS_LINES_SCHEMA = (
    f"line_id bigint, {LINE_FIELDS_DDL}, commodity_desc string, net_weight_kg double, "
    "declared_at timestamp, received_at timestamp"
)
REVISIONS_SCHEMA = f"revision_id bigint, line_id bigint, change_type string, {LINE_FIELDS_DDL}, revised_at timestamp"
REQUESTS_SCHEMA = (
    "request_id bigint, countries string, country_list array<string>, year_text string, "
    "scenario_id bigint, map_file string, consider_intermediates boolean"
)
DUTY_LINES_SCHEMA = (
    "product_code string, line_suffix string, ad_valorem double, specific_amount double, "
    "specific_unit string, duty_rule string"
)

TRADE_SCHEMA = "indicator string, year bigint, partner_name string, product_code string, value double"
TRADE_WITH_COUNTS_SCHEMA = f"{TRADE_SCHEMA}, n_lines bigint"
SCHEDULE_SCHEMA = (
    "indicator string, partner_name string, product_code string, value double"
)
CONCORDANCE_SCHEMA = "hs6 string, cpc string"
SECTOR_RESULT_SCHEMA = (
    "indicator string, year bigint, partner_name string, sam string, "
    "trade_value double, tariff double"
)
RESULT_DOCUMENT_SCHEMA = (
    f"data array<struct<{SECTOR_RESULT_SCHEMA}>>, "
    "imports map<string, struct<trade_value double, tariff double>>, "
    "exports map<string, struct<trade_value double, tariff double>>, "
    "intermediate_hs6 array<string>"
)
