"""Column names and schemas of the delivered tables and the star."""

from __future__ import annotations

from pyspark.sql import types as T

# Natural key of one monthly carrier-airport report.
REPORT_KEY = ["year", "month", "carrier", "airport"]

# The fifteen measures of a raw report, in table order.
MEASURES = [
    "arr_flights",
    "arr_del15",
    "carrier_ct",
    "weather_ct",
    "nas_ct",
    "security_ct",
    "late_aircraft_ct",
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
]

# Delayed-flight counts per cause; the staging step drops them.
CAUSE_COUNTS = ["carrier_ct", "weather_ct", "nas_ct", "security_ct", "late_aircraft_ct"]

# Delay minutes per cause, with the label each cause carries in reports.
CAUSE_DELAYS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
CAUSE_NAMES = ["carrier", "weather", "nas", "security", "late aircraft"]

# Raw report columns, in table order.
RAW_COLUMNS = ["year", "month", "carrier", "carrier_name", "airport", "airport_name", *MEASURES, "extract_id"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("airport_name", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("extract_id", T.LongType()),
    ]
)

EXTRACTS_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("period_month", T.DateType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

# Staged rows keep every raw column except the cause counts, plus city and state.
STAGED_MEASURES = [m for m in MEASURES if m not in CAUSE_COUNTS]
STAGED_COLUMNS = [
    "year",
    "month",
    "carrier",
    "carrier_name",
    "airport",
    "airport_name",
    *STAGED_MEASURES,
    "extract_id",
    "city",
    "state",
]

# Fact measure names and the staged column each one comes from, in table order.
FACT_MEASURES = [
    ("num_flights", "arr_flights"),
    ("num_delay", "arr_del15"),
    ("num_cancelled", "arr_cancelled"),
    ("num_diverted", "arr_diverted"),
    ("total_delay_time", "arr_delay"),
    ("carrier_delay", "carrier_delay"),
    ("weather_delay", "weather_delay"),
    ("nas_delay", "nas_delay"),
    ("security_delay", "security_delay"),
    ("late_aircraft_delay", "late_aircraft_delay"),
]
FACT_COLUMNS = ["id", "date_id", "carrier_id", "airport_id", *[name for name, _ in FACT_MEASURES]]

# Warehouse tables: column, SQL type, in load order. VARCHAR widths are enforced on load.
WAREHOUSE_TABLES = {
    "carrier": [("id", "INT"), ("carrier", "VARCHAR(10)"), ("carrier_name", "VARCHAR(100)")],
    "airport": [
        ("id", "INT"),
        ("airport", "VARCHAR(10)"),
        ("airport_name", "VARCHAR(100)"),
        ("city", "VARCHAR(100)"),
        ("state", "VARCHAR(10)"),
    ],
    "date": [("id", "INT"), ("date", "DATE"), ("year", "INT"), ("month", "INT")],
    "flights": [(c, "INT") for c in FACT_COLUMNS],
}

# Staging CSV file per star table, and the header texts the warehouse loader expects.
EXPORT_FILES = {"flights": "flights.csv", "carrier": "carriers.csv", "airport": "airports.csv", "date": "date.csv"}
EXPORT_HEADERS = {
    "flights": {
        "num_flights": "arr_flights",
        "num_delay": "arr_del15",
        "num_cancelled": "arr_cancelled",
        "num_diverted": "arr_diverted",
        "total_delay_time": "arr_delay",
    },
    "date": {"id": "date_id"},
}
