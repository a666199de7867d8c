"""Column names and table schemas shared by all jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENSORS = ("sensor_a", "sensor_b", "sensor_c")
READING_FIELDS = ("timestamp", "device_id", *SENSORS, "location")
REQUIRED_FIELDS = ("device_id", *SENSORS, "timestamp")

HOUR_KEYS = ("dt", "hour")
DEVICE_HOUR_KEYS = (*HOUR_KEYS, "device_id")
LOCATION_HOUR_KEYS = (*HOUR_KEYS, "location")

CURATED_TABLE = "iot_curated"
ANOMALY_TABLE = "iot_anomalies"


def _make_field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


_MEASUREMENT_FIELDS = [
    _make_field(
        "timestamp",
        TimestampType(),
        "When the reading was taken, by the clock of the device",
    ),
    _make_field("device_id", StringType(), "The device that took the reading"),
    _make_field("sensor_a", DoubleType(), "Temperature"),
    _make_field("sensor_b", DoubleType(), "Humidity"),
    _make_field("sensor_c", DoubleType(), "Pressure"),
]
_LOCATION_FIELD = _make_field(
    "location", StringType(), "Where the device was, if it said so"
)
_PARTITION_FIELDS = [
    _make_field("dt", StringType(), "UTC day of arrival, as YYYY-MM-DD"),
    _make_field("hour", StringType(), "UTC hour of arrival, from 00 to 23"),
]

READINGS_SCHEMA = StructType(
    [*_MEASUREMENT_FIELDS, _LOCATION_FIELD, *_PARTITION_FIELDS]
)

CURATED_SCHEMA = StructType(
    [
        *_MEASUREMENT_FIELDS,
        _LOCATION_FIELD,
        _make_field(
            "extra",
            MapType(StringType(), StringType()),
            "Fields the schema does not name",
        ),
        *_PARTITION_FIELDS,
    ]
)

ANOMALIES_SCHEMA = StructType(
    [
        *_MEASUREMENT_FIELDS,
        _make_field("metric", StringType(), "The sensor column that was flagged"),
        _make_field(
            "median", DoubleType(), "Median of that sensor for the device and hour"
        ),
        _make_field(
            "mad",
            DoubleType(),
            "Unscaled median absolute deviation, 1e-9 in place of zero",
        ),
        _make_field(
            "robust_z", DoubleType(), "Signed score, 0.6745 * (value - median) / mad"
        ),
        *_PARTITION_FIELDS,
    ]
)

ALERTS_SCHEMA = StructType(
    [
        *_PARTITION_FIELDS,
        _make_field("alert_hour", StringType(), "Start of the hour as ISO-8601 text"),
        _make_field("subject", StringType(), "Subject line of the notification"),
        _make_field("count", LongType(), "Anomaly rows in the hour"),
        _make_field(
            "max_abs_robust_z", DoubleType(), "Greatest score magnitude in the hour"
        ),
        _make_field(
            "top_devices", StringType(), "Most flagged devices, as device=rows pairs"
        ),
        _make_field("threshold", DoubleType(), "Score cut-off that was applied"),
        _make_field("output_uri", StringType(), "Folder that holds the anomaly rows"),
        _make_field("message", StringType(), "Body of the notification, a JSON object"),
    ]
)

STREAM_RECORDS_SCHEMA = StructType(
    [
        _make_field(
            "sequence_number",
            LongType(),
            "Unique number that the stream gave the record",
        ),
        _make_field(
            "partition_key",
            StringType(),
            "Key that the producer chose, as a rule the device",
        ),
        _make_field(
            "arrived_at", TimestampType(), "When the stream accepted the record"
        ),
        _make_field("payload", BinaryType(), "As a rule one JSON object in UTF-8"),
    ]
)
