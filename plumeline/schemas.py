"""Column names, keys and schemas for the daily tables and the live feed."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POLLUTANTS = ("no2", "o3", "so2", "co")

# Daily measures per pollutant, mapping each clean column suffix to its raw suffix.
MEASURES = {
    "mean": "mean",
    "day_max": "1st_max_value",
    "hour_max": "1st_max_hour",
    "aqi": "aqi",
}

# Maps the 16 measure columns of the clean table to their raw source columns.
MEASURE_COLUMNS = {
    f"{pollutant}_{clean_suffix}": f"{pollutant}_{raw_suffix}"
    for pollutant in POLLUTANTS
    for clean_suffix, raw_suffix in MEASURES.items()
}
AQI_COLUMNS = tuple(f"{pollutant}_aqi" for pollutant in POLLUTANTS)
PLACE_COLUMNS = ("site_num", "address", "state", "county", "city")
WEATHER_COLUMNS = ("temperature", "air_pressure", "humidity", "wind_speed")

# Site numbers are unique only within a county, and city names only within a state.
SITE_KEY = ("state", "county", "site_num")
SITE_DAY_KEY = (*SITE_KEY, "date_local")
CITY_KEY = ("state", "city")
CITY_READING_KEY = (*CITY_KEY, "observed_at")

# Placeholder city value reported by rural sites.
RURAL = "Not in a city"

# AQI threshold above which air is unhealthy, at least for sensitive groups.
UNHEALTHY_AQI = 100


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RAW_COLUMNS = (
    "state_code",
    "county_code",
    *PLACE_COLUMNS,
    "date_local",
    *(
        f"{pollutant}_{suffix}"
        for pollutant in POLLUTANTS
        for suffix in ("units", *MEASURES.values())
    ),
)

DAILY_SCHEMA = _struct(
    **dict.fromkeys(PLACE_COLUMNS, StringType()),
    date_local=DateType(),
    **dict.fromkeys(MEASURE_COLUMNS, DoubleType()),
)

LOCATION_SCHEMA = _struct(
    location_id=LongType(), city=StringType(), state=StringType(), country=StringType()
)

MESSAGE_SCHEMA = _struct(
    message_id=LongType(),
    received_at=TimestampType(),
    key=BinaryType(),
    payload=BinaryType(),
)

# A response from the live data service. Only error responses include `data.message`.
SERVICE_RESPONSE_SCHEMA = _struct(
    status=StringType(),
    data=_struct(
        message=StringType(),
        city=StringType(),
        state=StringType(),
        country=StringType(),
        location=_struct(type=StringType(), coordinates=ArrayType(DoubleType())),
        current=_struct(
            pollution=_struct(
                ts=TimestampType(),
                aqius=IntegerType(),
                mainus=StringType(),
                aqicn=IntegerType(),
                maincn=StringType(),
            ),
            weather=_struct(
                ts=TimestampType(),
                tp=IntegerType(),
                pr=IntegerType(),
                hu=IntegerType(),
                ws=DoubleType(),
                wd=IntegerType(),
                ic=StringType(),
            ),
        ),
    ),
)

_CONDITION_FIELDS = {
    "aqi": IntegerType(),
    "pollutant": StringType(),
    "temperature": IntegerType(),
    "air_pressure": IntegerType(),
    "humidity": IntegerType(),
    "wind_speed": DoubleType(),
    "wind_direction": IntegerType(),
}

# The flattened JSON record on the clean topic.
FEED_RECORD_SCHEMA = _struct(
    city=StringType(),
    state=StringType(),
    timestamp=TimestampType(),
    **_CONDITION_FIELDS,
)

# A stored feed record, with its ID and arrival timestamp.
OBSERVATION_SCHEMA = _struct(
    observation_id=LongType(),
    received_at=TimestampType(),
    city=StringType(),
    state=StringType(),
    observed_at=TimestampType(),
    **_CONDITION_FIELDS,
)

COUNTER_INCREMENT_SCHEMA = _struct(
    counter_id=StringType(), replica_id=StringType(), seq=LongType(), delta=LongType()
)

COUNTER_REPORT_SCHEMA = _struct(
    counter_id=StringType(),
    holder_id=StringType(),
    replica_id=StringType(),
    slot_value=LongType(),
)

# Schemas of the tables in a data folder. Each table is stored as `<name>.parquet`.
TABLE_SCHEMAS = {
    "daily_history": DAILY_SCHEMA,
    "daily_raw": _struct(**dict.fromkeys(RAW_COLUMNS, StringType())),
    "poll_locations": LOCATION_SCHEMA,
    "api_messages": MESSAGE_SCHEMA,
    "feed_messages": MESSAGE_SCHEMA,
    "observations": OBSERVATION_SCHEMA,
    "counter_increments": COUNTER_INCREMENT_SCHEMA,
    "counter_states": COUNTER_REPORT_SCHEMA,
}
