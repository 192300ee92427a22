"""Source files, schemas and bronze table names for the housing market dataset."""

from collections.abc import Iterable

from filequay.layout import KeyedLayout

# Measures reported per region and month, with their data types.
MEASURES = {
    "listings": "bigint",
    "homes_sold": "bigint",
    "median_price": "double",
    "price_per_sqft": "double",
    "median_rent": "double",
    "days_on_market": "double",
    "price_cut_pct": "double",
    "value_index": "double",
}

SERIES_KEY = ("region_code", "period_end")

# Series schemas, with columns in file order. States and cities use names as region codes; the zip
# series also includes a county code.
_REGION_TYPES = {"period_end": "date", "region_code": "bigint", "region_name": "string"}
SERIES_TYPES = {**_REGION_TYPES, **MEASURES, "footnote": "string"}
NAMED_SERIES_TYPES = {**SERIES_TYPES, "region_code": "string"}
ZIP_SERIES_TYPES = {
    **_REGION_TYPES,
    "county_code": "bigint",
    **MEASURES,
    "footnote": "string",
}

# Series that receive revisions are partitioned by month so merges skip unaffected months.
_MONTH_PARTITION = ("period_month", "year(period_end) * 100 + month(period_end)")
SERIES_BY_MONTH = KeyedLayout(SERIES_TYPES, SERIES_KEY, *_MONTH_PARTITION)
MEASURES_BY_MONTH = KeyedLayout(
    {name: SERIES_TYPES[name] for name in (*SERIES_KEY, *MEASURES)},
    SERIES_KEY,
    *_MONTH_PARTITION
)

# Each geographic level has a CSV source ``<level>_series.csv``.
LEVELS = ("zip", "county", "state", "city", "metro")
ZIP_PARTS = 4

# Source subdirectories for incoming files, and file name prefixes for the two catalog types.
NEIGHBORHOOD_FOLDER = "neighborhood"
CATALOG_FOLDER = "catalogs"
METRICS_PREFIX = "metrics_"
FIELDS_PREFIX = "fields_"

# Bronze table names.
ZIP_TABLE = "zip_ts_bronze"
COUNTY_TABLE = "county_ts_json_bronze"
STATE_TABLE = "state_ts_xml_bronze"
NEIGHBORHOOD_TABLE = "neighborhood_ts_dlt_bronze"
METRICS_TABLE = "all_available_metrics_bronze"
FIELDS_TABLE = "fields_per_level_bronze"
CITY_TABLE = "city_ts_bronze"

# Bronze tables loaded as-is from CSV, mapped to their source names.
SUPPORTING_TABLES = {
    CITY_TABLE: "city_series",
    "metro_ts_bronze": "metro_series",
    "county_crosswalk_bronze": "county_crosswalk",
    "cities_crosswalk_bronze": "city_crosswalk",
    "data_dictionary_bronze": "data_dictionary",
}

CSV_SOURCES = (
    "zip_series",
    "county_series",
    "state_series",
    *SUPPORTING_TABLES.values(),
)


def get_series_types(level: str) -> dict[str, str]:
    """Return the column types for a geographic level's series."""
    return {
        "zip": ZIP_SERIES_TYPES,
        "state": NAMED_SERIES_TYPES,
        "city": NAMED_SERIES_TYPES,
    }.get(level, SERIES_TYPES)


def get_value_types(columns: Iterable[str]) -> dict[str, str]:
    """Return value column types for a wide series. ``<measure>_<segment>`` uses the measure's type."""
    count_measures = tuple(
        name for name, cell_type in MEASURES.items() if cell_type == "bigint"
    )
    return {
        name: "bigint" if name.startswith(count_measures) else "double"
        for name in columns
        if name in MEASURES or name not in SERIES_TYPES
    }


def select_types(types: dict[str, str], *names: str) -> dict[str, str]:
    """Return the types of the named columns, in the order given."""
    return {name: types[name] for name in names}
