"""Turn a DataFrame of raw files into records.

A record is a map from field name to text, so files with different fields unite by name without a
pass to infer a schema. `operators.cleaning` gives the fields their types.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice, starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, posexplode, size
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.schema import HOUR_KEYS
from fleetgauge.sources.formats import (
    FORMATS,
    Opener,
    json_text,
    compute_text_stats,
    parse_file,
    decompress_content,
)
from fleetgauge.sources.raw_zone import iter_file_openers

# How each format is named by convention, before an optional `.gz`.
_NAME_PATTERNS = {
    "json_array": r"\.json",
    "jsonl": r"\.jsonl",
    "concatenated_json": r"/[^/.]*",
    "csv": r"\.csv",
}

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_DECODED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "status": pa.string(),
        "plain_bytes": pa.int64(),
        "valid_utf8": pa.bool_(),
        "lines": pa.int64(),
    }
)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")

# A file's records leave Python in chunks of this many, so that no row grows with the file.
_RECORDS_PER_CHUNK = 5_000


def path_matches_format(file_format: str) -> Column:
    """Tell whether a file's `path` has the conventional name for `file_format`."""
    return col("path").rlike(rf"{_NAME_PATTERNS[file_format]}(\.gz)?\z")


def parse_files(files: DataFrame, file_format: str | None = None) -> DataFrame:
    """Parse each file as `file_format`, or else as its content suggests.

    The result serves both `records_of` and `outcomes_of`. An unreadable file never fails the job.
    """
    return _parse(
        files, [file_format] if file_format else FORMATS, text_fields, _FIELDS_TYPE
    )


def extract_records(parsed: DataFrame) -> DataFrame:
    """Give one row of `(path, dt, hour, format, record_no, fields)` per record."""
    exploded = parsed.select("*", posexplode("records").alias("position", "fields"))
    record_no = (col("offset") + col("position") + 1).alias("record_no")
    return exploded.select("path", *HOUR_KEYS, "format", record_no, "fields")


def extract_file_outcomes(parsed: DataFrame) -> DataFrame:
    """Give one row of `(path, dt, hour, status, format, records, skipped, size_bytes)` per file."""
    records = (col("offset") + size("records")).cast("long").alias("records")
    return parsed.where("is_last").select(
        "path", *HOUR_KEYS, "status", "format", records, "skipped", "size_bytes"
    )


def read_records(files: DataFrame, file_format: str | None = None) -> DataFrame:
    """Parse files straight to records."""
    return extract_records(parse_files(files, file_format))


def records_as_json(files: DataFrame) -> DataFrame:
    """Give each record of any format as `(path, dt, hour, line)`, one line of JSON."""
    parsed = _parse(files, FORMATS, json_text, pa.string())
    return parsed.select("path", *HOUR_KEYS, explode("records").alias("line"))


def decode_files(files: DataFrame) -> DataFrame:
    """Inflate and decode files as streams, without parsing them.

    Gives `(path, status, plain_bytes, valid_utf8, lines)`, where blank lines do not count. A
    damaged archive has the status `bad_gzip` and nulls otherwise.
    """
    return _select_file_columns(files).mapInArrow(
        _decode_batches, from_arrow_schema(_DECODED_SCHEMA)
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def decoded(file: dict, stored: Opener) -> dict:
        if plain := decompress_content(file["path"], stored):
            return dict(file, status="ok", **compute_text_stats(plain))
        return dict(file, status="bad_gzip")

    rows = starmap(decoded, iter_file_openers(batches))
    while some := list(islice(rows, _RECORDS_PER_CHUNK)):
        yield pa.RecordBatch.from_pylist(some, _DECODED_SCHEMA)


def text_fields(record: dict[str, Any]) -> dict[str, str | None]:
    """Give other values than strings as their JSON text, and make all of it valid Unicode."""
    fields = {}
    for name, value in record.items():
        if value is not None and not isinstance(value, str):
            value = json_text(value)
        if value and not value.isascii():
            value = _LONE_SURROGATE.sub(_REPLACEMENT_CHAR, value)
        fields[
            name if name.isascii() else _LONE_SURROGATE.sub(_REPLACEMENT_CHAR, name)
        ] = value
    return fields


def _parse(
    files: DataFrame, formats: Sequence[str], render: Callable, record_type: pa.DataType
) -> DataFrame:
    schema = pa.schema(
        [
            *((name, pa.string()) for name in ("path", *HOUR_KEYS, "status", "format")),
            ("size_bytes", pa.int64()),
            ("skipped", pa.int64()),
            ("is_last", pa.bool_()),
            ("offset", pa.int32()),
            ("records", pa.list_(record_type)),
        ]
    )
    parse_batches = partial(_parse_batches, formats, render, schema)
    return _select_file_columns(files).mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def _select_file_columns(files: DataFrame) -> DataFrame:
    """Keep only what a task needs to name each file and to read it."""
    source = ["content"] if "content" in files.columns else ["root", "size_bytes"]
    return files.select("path", *HOUR_KEYS, *source)


def _parse_batches(
    formats: Sequence[str],
    render: Callable,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    files = iter_file_openers(batches)
    chunks = []
    held = 0
    for chunk in (
        chunk for file in files for chunk in _iter_record_chunks(*file, formats)
    ):
        chunks.append(chunk)
        held += len(chunk["records"]) or 1
        if held >= _RECORDS_PER_CHUNK:
            yield _to_record_batch(chunks, render, schema)
            chunks, held = [], 0
    yield _to_record_batch(chunks, render, schema)


def _to_record_batch(
    chunks: list[dict], render: Callable, schema: pa.Schema
) -> pa.RecordBatch:
    """Render the records only if Arrow refuses them as they are; most hold nothing but text."""
    try:
        return pa.RecordBatch.from_pylist(chunks, schema)
    except (pa.ArrowTypeError, UnicodeError):
        rendered = [
            dict(chunk, records=list(map(render, chunk["records"]))) for chunk in chunks
        ]
        return pa.RecordBatch.from_pylist(rendered, schema)


def _iter_record_chunks(
    file: dict, stored: Opener, formats: Sequence[str]
) -> Iterator[dict]:
    """Give a file's records in chunks. There is always a last one, which has the file's totals."""
    status, found, entries = parse_file(file["path"], stored, formats)
    file.update(status=status, format=found)
    offset, skipped, is_last = 0, 0, False
    while not is_last:
        taken = list(islice(entries, _RECORDS_PER_CHUNK))
        records = [entry for entry in taken if entry is not None]
        skipped += len(taken) - len(records)
        is_last = len(taken) < _RECORDS_PER_CHUNK
        yield dict(
            file, offset=offset, records=records, skipped=skipped, is_last=is_last
        )
        offset += len(records)
