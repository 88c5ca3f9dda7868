"""Declared schemas of the gridded-climate tables and of the processed outputs.

Input tables are always read with these schemas rather than inferred ones, so
a malformed file fails at the scan instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

LAND_PRODUCT = "LANDSFC_M_V1"
PRECIP_PRODUCT = "PRECIP_M_V7"
PRODUCTS = (LAND_PRODUCT, PRECIP_PRODUCT)

# The 28 float variables of a land-surface granule, in stored column order.
LAND_VARIABLES = (
    "Evap_tavg",
    "LWdown_f_tavg",
    "Lwnet_tavg",
    "Psurf_f_tavg",
    "Qair_f_tavg",
    "Qg_tavg",
    "Qh_tavg",
    "Qle_tavg",
    "Qs_tavg",
    "Qsb_tavg",
    "RadT_tavg",
    "Rainf_f_tavg",
    "SWE_inst",
    "SWdown_f_tavg",
    "SnowCover_inst",
    "SnowDepth_inst",
    "Snowf_tavg",
    "Swnet_tavg",
    "Tair_f_tavg",
    "Wind_f_tavg",
    "SoilMoi00_10cm_tavg",
    "SoilMoi10_40cm_tavg",
    "SoilMoi40_100cm_tavg",
    "SoilMoi100_200cm_tavg",
    "SoilTemp00_10cm_tavg",
    "SoilTemp10_40cm_tavg",
    "SoilTemp40_100cm_tavg",
    "SoilTemp100_200cm_tavg",
)

# Soil temperature layers (Kelvin) and the Celsius output column of each.
SOIL_TEMPERATURES = (
    ("SoilTemp00_10cm_tavg", "temp_00_10_cm"),
    ("SoilTemp10_40cm_tavg", "temp_10_40_cm"),
    ("SoilTemp40_100cm_tavg", "temp_40_100_cm"),
    ("SoilTemp100_200cm_tavg", "temp_100_200_cm"),
)

# Land variables copied unchanged into the water-balance table, in output order.
PASS_THROUGH_VARIABLES = tuple(
    v for v in LAND_VARIABLES if v != "Evap_tavg" and not v.startswith("SoilTemp")
)

# Layers of a raw precipitation granule, in extraction order.
PRECIP_LAYERS = (
    "precipitation",
    "randomError",
    "gaugeRelativeWeighting",
    "probabilityLiquidPrecipitation",
    "precipitationQualityIndex",
)

CELL_MONTH_KEY = ("lon", "lat", "year", "month")


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<bigint>": T.ArrayType(T.LongType()),
    "array<double>": T.ArrayType(T.DoubleType()),
    "array<float>": T.ArrayType(T.FloatType()),
}


def _struct(spec: str) -> T.StructType:
    """A StructType from ``"name type, name type, ..."`` with the simple types above."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


LAND_SURFACE = _struct(
    "time timestamp_ntz, lat double, lon double, "
    + ", ".join(f"{v} float" for v in LAND_VARIABLES)
    + ", year int, month int, granule_id bigint"
)

PRECIP_MONTHLY = _struct(
    "time timestamp_ntz, lon float, lat float, precipitation float, "
    "year int, month int, granule_id bigint"
)

PRECIP_EXTRACT = _struct(
    "time_bnds timestamp_ntz, latitude float, longitude float, "
    + ", ".join(f"{v} float" for v in PRECIP_LAYERS)
    + ", granule_id bigint"
)

DENSE_GRANULES = _struct(
    "granule_id bigint, short_name string, axis_order string, "
    "time_start_sec array<bigint>, lon array<double>, lat array<double>, "
    "fill_value float, precipitation array<float>, randomError array<float>, "
    "Evap_tavg array<float>, Tair_f_tavg array<float>"
)

GRANULE_CATALOG = _struct(
    "granule_id bigint, short_name string, title string, time_start timestamp, "
    "time_end timestamp, updated timestamp, pos bigint, body string"
)

FETCH_REQUESTS = _struct(
    "request_id bigint, short_name string, start_date string, end_date string, "
    "requested_at timestamp"
)

VARIABLE_UNITS = _struct(
    "variable string, short_name string, long_name string, units string, "
    "valid_min double, valid_max double, fill_value double"
)

CLIP_BOXES = _struct(
    "box_id int, name string, lon_min double, lon_max double, lat_min double, lat_max double"
)

TABLES = {
    "land_surface": LAND_SURFACE,
    "precip_monthly": PRECIP_MONTHLY,
    "precip_extract": PRECIP_EXTRACT,
    "dense_granules": DENSE_GRANULES,
    "granule_catalog": GRANULE_CATALOG,
    "fetch_requests": FETCH_REQUESTS,
    "variable_units": VARIABLE_UNITS,
    "clip_boxes": CLIP_BOXES,
}

# The processed water-balance table: 36 columns, in this order.
WATER_BALANCE = _struct(
    "lon double, lat double, year int, month int, precipitation float, "
    + ", ".join(f"{v} float" for v in PASS_THROUGH_VARIABLES)
    + ", "
    + ", ".join(f"{c} float" for _, c in SOIL_TEMPERATURES)
    + ", date bigint, evapotranspiracao float, balanco_hidrico float, "
    "disponibilidade_hidrica double"
)

# The long table of flattened land granules.
INGESTED_LAND = _struct(
    "time timestamp, lon double, lat double, Evap_tavg float, Tair_f_tavg float, "
    "year int, month int, granule_id bigint"
)

# The long table of flattened precipitation granules.
INGESTED_PRECIP = _struct(
    "time timestamp, lon double, lat double, precipitation float, "
    "year int, month int, granule_id bigint"
)
