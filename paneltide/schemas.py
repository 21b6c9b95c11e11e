"""Fixed schemas of the landed statistics feed and the series labels it uses."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_SCHEMA = StructType(
    [
        StructField("row_seq", LongType()),
        StructField("extract_id", LongType()),
        StructField("source_desc", StringType()),
        StructField("commodity_desc", StringType()),
        StructField("agg_level_desc", StringType()),
        StructField("area_code", StringType()),
        StructField("area_name", StringType()),
        StructField("area_ansi", StringType()),
        StructField("county_name", StringType()),
        StructField("year", IntegerType()),
        StructField("freq_desc", StringType()),
        StructField("reference_period_desc", StringType()),
        StructField("statisticcat_desc", StringType()),
        StructField("unit_desc", StringType()),
        StructField("short_desc", StringType()),
        StructField("domain_desc", StringType()),
        StructField("value_text", StringType()),
        StructField("cv_pct", StringType()),
        StructField("load_time", TimestampType()),
        StructField("footnote", StringType()),
    ]
)

EXTRACTS_SCHEMA = StructType(
    [
        StructField("extract_id", LongType()),
        StructField("release_label", StringType()),
        StructField("request_text", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("declared_rows", LongType()),
        StructField("landings", IntegerType()),
        StructField("status", StringType()),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("series_label", StringType()),
        StructField("commodity_desc", StringType()),
        StructField("unit_desc", StringType()),
        StructField("measure", StringType()),
        StructField("role", StringType()),
        StructField("to_panel_unit", DoubleType()),
    ]
)

# Columns of the parsed observation table, in output order.
OBSERVATION_COLUMNS = [
    "row_seq",
    "extract_id",
    "source_desc",
    "area_code",
    "area_name",
    "year",
    "short_desc",
    "value_text",
    "value",
]

# Exact series labels of the honey feed (spaces, commas, "$" and "/" are part
# of each label; the volume label is a prefix of the yield label).
VOLUME_LABEL = "HONEY - OUTPUT, MEASURED IN LB"
YIELD_LABEL = "HONEY - OUTPUT, MEASURED IN LB / COLONY"
REVENUE_LABEL = "HONEY - OUTPUT, MEASURED IN $"
PRICE_LABEL = "HONEY - PRICE PAID TO PRODUCER, MEASURED IN $ / LB"
PRICE_CENTS_LABEL = "HONEY - PRICE PAID TO PRODUCER, MEASURED IN CENTS / LB"
COLONIES_LABEL = "HONEY, COLONIES - INVENTORY, MEASURED IN COLONIES"

# Panel measure name -> series label, in panel column order.
PANEL_SERIES = {
    "volume": VOLUME_LABEL,
    "unit_yield": YIELD_LABEL,
    "revenue": REVENUE_LABEL,
    "price": PRICE_LABEL,
    "capacity": COLONIES_LABEL,
}

PANEL_MEASURES = list(PANEL_SERIES)

# The feed slice the analysis studies: honey, area totals, from 2015 on.
TARGET_COMMODITY = "HONEY"
TARGET_LEVEL = "STATE"
FIRST_YEAR = 2015
LAST_YEAR = 2023

PANEL_SCHEMA_COLUMNS = [
    "area_code",
    "year",
    "volume",
    "unit_yield",
    "revenue",
    "price",
    "capacity",
    "share",
]

OBSERVATION_SCHEMA = StructType(
    [StructField("value", DoubleType()) if c == "value" else FEED_SCHEMA[c] for c in OBSERVATION_COLUMNS]
)
