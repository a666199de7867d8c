"""The library's rules restated in plain Python, one row at a time, to check the jobs against."""

import gzip
import json
import math
import re
import statistics
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import zip_longest

SENSORS = ("sensor_a", "sensor_b", "sensor_c")
REQUIRED_FIELDS = ("device_id", *SENSORS, "timestamp")
KNOWN_FIELDS = (*REQUIRED_FIELDS, "location")

_NUMBER_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)", re.I | re.A
)
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?", re.A
)
_HOUR_FILE_PATTERN = re.compile(r"iot/ingest/dt=(\d{4}-\d\d-\d\d)/hour=(\d\d)/.*[^/]")
_CSV_CELL_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|(?!")([^,\n]*?))(,|\r?\n|\Z)')


def group_by(rows, *keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def to_number(text):
    return float(text) if text and _NUMBER_PATTERN.fullmatch(text.strip(" ")) else None


def to_time(text):
    if not (text and _TIMESTAMP_PATTERN.fullmatch(text.strip(" "))):
        return None
    try:
        moment = datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return moment.replace(tzinfo=moment.tzinfo or timezone.utc).astimezone(timezone.utc)


def typed(fields: dict) -> dict:
    values = {name: fields.get(name) for name in KNOWN_FIELDS}
    text = {
        k: v if v is None or isinstance(v, str) else json.dumps(v)
        for k, v in values.items()
    }
    numbers = {sensor: to_number(text[sensor]) for sensor in SENSORS}
    return {**text, **numbers, "timestamp": to_time(text["timestamp"])}


def is_complete(row) -> bool:
    return all(
        row[sensor] is not None and not math.isnan(row[sensor]) for sensor in SENSORS
    )


def is_finite(row) -> bool:
    return all(
        row[sensor] is not None and math.isfinite(row[sensor]) for sensor in SENSORS
    )


def baseline(values) -> tuple[float, float]:
    median = statistics.median(values)
    if not math.isfinite(median):
        return median, math.nan
    spread = statistics.median(abs(value - median) for value in values)
    return median, 1e-9 if spread == 0 else spread


def score(value, median, mad) -> float:
    return 0.6745 * (value - median) / mad


def scores(rows, keys=("dt", "hour", "device_id")) -> list[dict]:
    usable = [
        row
        for row in rows
        if is_complete(row) and all(row[k] is not None for k in keys)
    ]
    values = [
        {**row, "metric": name, "value": row[name]}
        for row in usable
        for name in SENSORS
    ]
    for series in group_by(values, *keys, "metric").values():
        median, mad = baseline([row["value"] for row in series])
        for row in series:
            row.update(
                median=median, mad=mad, robust_z=score(row["value"], median, mad)
            )
    return values


def anomalies(rows, threshold=3.5, keys=("dt", "hour", "device_id")) -> list[dict]:
    return [row for row in scores(rows, keys) if abs(row["robust_z"]) >= threshold]


def alerts(flagged) -> list[dict]:
    summaries = []
    for (dt, hour), rows in group_by(flagged, "dt", "hour").items():
        counts = Counter(row["device_id"] for row in rows)
        leaders = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3]
        summaries.append(
            {
                "dt": dt,
                "hour": hour,
                "count": len(rows),
                "max_abs_robust_z": max(abs(row["robust_z"]) for row in rows),
                "top_devices": ",".join(
                    f"{device}={count}" for device, count in leaders
                ),
            }
        )
    return summaries


def remove_outliers_iteratively(values) -> dict:
    kept, passes = list(values), 0
    while True:
        median, mad = baseline(kept)
        staying = [value for value in kept if not abs(score(value, median, mad)) >= 3.5]
        if len(staying) == len(kept):
            figures = {
                "rounds": passes,
                "removed": len(values) - len(kept),
                "kept": len(kept),
            }
            return {**figures, "median": median, "mad": mad}
        kept, passes = staying, passes + 1


def json_value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def filter_hourly_files(objects) -> list[dict]:
    located = (
        (stored, _HOUR_FILE_PATTERN.fullmatch(stored["path"])) for stored in objects
    )
    return [
        {**stored, "dt": found[1], "hour": found[2]}
        for stored, found in located
        if found and to_time(f"{found[1]}T{found[2]}:00")
    ]


def plain_bytes(file) -> bytes | None:
    try:
        return (
            gzip.decompress(file["content"])
            if file["path"].endswith(".gz")
            else file["content"]
        )
    except (OSError, EOFError, zlib.error):
        return None


def non_blank_lines(data: bytes) -> list[str]:
    return [
        line
        for line in data.decode(errors="replace").split("\n")
        if line.strip(" \t\r")
    ]


def parse_records(file_format: str, data: bytes) -> list[dict]:
    text = data.decode(errors="replace")
    if file_format == "csv":
        values = _parse_csv_records(data)
    elif file_format == "jsonl":
        values = map(json_value, non_blank_lines(data))
    elif file_format == "json_array":
        whole = json_value(text)
        values = (
            whole
            if isinstance(whole, list) and whole and isinstance(whole[0], dict)
            else []
        )
    else:
        values = _iter_leading_json_values(text)
    return [value for value in values if isinstance(value, dict)]


def detect_format(data: bytes) -> str | None:
    for name in ("json_array", "jsonl", "concatenated_json", "csv"):
        if parse_records(name, data) and (
            name != "jsonl" or len(non_blank_lines(data)) > 1
        ):
            return name
    return None


def records(files, file_format=None) -> list[dict]:
    found = []
    for file in files:
        data = plain_bytes(file) or b""
        name = file_format or detect_format(data)
        for number, fields in enumerate(
            parse_records(name, data) if name else [], start=1
        ):
            found.append(
                dict(
                    file, **typed(fields), format=name, record_no=number, fields=fields
                )
            )
    return found


def missing_fields(hour_records) -> list[str]:
    return [
        name
        for name in REQUIRED_FIELDS
        if not any(name in row["fields"] for row in hour_records)
    ]


def curated(all_records) -> list[dict]:
    hours = group_by(all_records, "dt", "hour").values()
    return [
        row
        for rows in hours
        if not missing_fields(rows)
        for row in rows
        if is_complete(row)
    ]


def decoded(stream_records) -> list[dict]:
    rows = []
    for record in stream_records:
        fields = json_value(record["payload"].decode(errors="replace"))
        arrival = record["arrived_at"]
        parsed = isinstance(fields, dict)
        place = {"dt": f"{arrival:%Y-%m-%d}", "hour": f"{arrival:%H}", "parsed": parsed}
        rows.append({**record, **place, **typed(fields if parsed else {})})
    return rows


def _iter_leading_json_values(text: str):
    while text := text.lstrip():
        try:
            value, length = json.JSONDecoder().raw_decode(text)
        except ValueError:
            return
        yield value
        text = text[length:]


def _parse_csv_records(data: bytes) -> list[dict]:
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        return []
    rows, row, position = [], [], 0
    while position < len(text) or row:
        cell = _CSV_CELL_PATTERN.match(text, position)
        if not cell:
            return []
        row.append(cell[2] if cell[1] is None else cell[1].replace('""', '"'))
        position = cell.end()
        if cell[3] != ",":
            rows += [row] if len(row) > 1 or cell[0].strip() else []
            row = []
    if not rows or any(len(row) > len(rows[0]) for row in rows):
        return []
    cells = ([*zip_longest(rows[0], row)] for row in rows[1:])
    return [{name: value or None for name, value in reversed(pairs)} for pairs in cells]
