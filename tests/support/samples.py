"""Builders for small test inputs. All test readings, files and stream records are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.hours import Hour
from fleetgauge.schema import ANOMALIES_SCHEMA, READINGS_SCHEMA

DAY = "2025-08-20"
MIDNIGHT = datetime(2025, 8, 20, tzinfo=timezone.utc)


def at(hours=0, minutes=0, seconds=0, microseconds=0) -> datetime:
    """Return the UTC timestamp at the given offset from the start of `DAY`."""
    return MIDNIGHT + timedelta(0, seconds, microseconds, minutes=minutes, hours=hours)


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def reading(sensor_a=20.0, **overrides) -> dict:
    sensors = {"sensor_a": sensor_a, "sensor_b": 45.0, "sensor_c": 1013.0}
    metadata = {"location": "hall", "dt": DAY, "hour": "05"}
    return {"timestamp": at(5), "device_id": "d1", **sensors, **metadata, **overrides}


def series(values, **overrides) -> list[dict]:
    """Build readings for a single device and hour, varying only `sensor_a`."""
    return [reading(float(value), **overrides) for value in values]


def make_readings_df(spark, rows):
    return make_df(spark, rows, READINGS_SCHEMA)


def make_anomalies_df(spark, scores, **overrides):
    rows = [reading(metric="sensor_a", robust_z=score, **overrides) for score in scores]
    return make_df(spark, rows, ANOMALIES_SCHEMA)


def make_event_json(sensor_a=20.0, **overrides) -> str:
    """Serialize one reading as JSON, omitting any field set to `...`."""
    fields = {**reading(sensor_a), "dt": ..., "hour": ..., **overrides}
    payload = {name: value for name, value in fields.items() if value is not ...}
    return json.dumps(payload, default=datetime.isoformat)


def write_raw_file(raw_root, hour: int, file_name: str, *lines: str) -> None:
    """Write a raw file to the hourly partition that starts `hour` hours into `DAY`."""
    path = Path(raw_root, "iot/ingest", Hour.holding(at(hour)).folder, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
