"""Fixed schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

from meteolake.functions.numbers import MEASURES

# Six-field daily rows (plus the optional station key), as a typed CSV read
# yields them.  Every field is nullable.
DAILY_RAW_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("date", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)
DAILY_RAW_COLUMNS = [f.name for f in DAILY_RAW_SCHEMA.fields]

# Cleaned daily rows.
DAILY_COLUMNS = ["station_id", "date"] + MEASURES
CALENDAR_COLUMNS = ["year", "month", "day"]

# JSON payload of one observation message (and of one API array element).
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("date", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)
READING_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

# Columns of a message topic landed as files, as the Kafka source yields them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Export header spelling -> our column name.  Header spelling differs between
# archive vintages, so every reader takes this mapping as a parameter.
EXPORT_HEADERS = {
    "Longitude (x)": "longitude_x",
    "Latitude (y)": "latitude_y",
    "Station Name": "station_name",
    "Climate ID": "climate_id",
    "Date/Time": "date_time",
    "Year": "year",
    "Month": "month",
    "Day": "day",
    "Data Quality": "data_quality",
    "Max Temp (°C)": "max_temp_c",
    "Max Temp Flag": "max_temp_flag",
    "Min Temp (°C)": "min_temp_c",
    "Min Temp Flag": "min_temp_flag",
    "Mean Temp (°C)": "mean_temp_c",
    "Mean Temp Flag": "mean_temp_flag",
    "Heat Deg Days (°C)": "heat_deg_days_c",
    "Cool Deg Days (°C)": "cool_deg_days_c",
    "Total Rain (mm)": "total_rain_mm",
    "Total Snow (cm)": "total_snow_cm",
    "Total Precip (mm)": "total_precip_mm",
    "Total Precip Flag": "total_precip_flag",
    "Snow on Grnd (cm)": "snow_on_grnd_cm",
    "Dir of Max Gust (10s deg)": "dir_of_max_gust_10s_deg",
    "Spd of Max Gust (km/h)": "spd_of_max_gust_kmh",
}
