"""Read known JSON Lines files of any size using Spark's built-in parser."""

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.functions.coerce import parse_reading
from fleetgauge.hours import Hour
from fleetgauge.schema import HOUR_KEYS
from fleetgauge.sources.formats import Opener, decompress_content
from fleetgauge.sources.ingest import path_matches_format
from fleetgauge.sources.payloads import parse_payloads
from fleetgauge.sources.raw_zone import RawZone, iter_file_openers

SPLIT_ABOVE_BYTES = 128 << 20

# Matches compaction output files, whose names are generated by Spark.
_COMPACTED_FILE_PATTERN = r"/part-[^/]*\.txt\.gz\z"

_BATCH_BYTES = 4 << 20
_LINES_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in ("path", *HOUR_KEYS)), ("line", pa.binary())]
)


def read_json_lines(
    zone: RawZone,
    hours: Iterable[Hour] | None = None,
    split_above: int = SPLIT_ABOVE_BYTES,
) -> DataFrame:
    """Return a `parsed` flag and reading per non-blank line of `*.jsonl[.gz]` and compacted files.

    A line is parsed if it is exactly one JSON object. Uncompressed files are read in splits of
    `split_above` bytes, which does not affect the output. Each file also emits one sentinel row
    with a null `parsed`, so that empty and corrupt files appear in the result.
    """
    listing_df = zone.listing(hours).where(
        path_matches_format("jsonl") | col("path").rlike(_COMPACTED_FILE_PATTERN)
    )
    size, start = col("size_bytes"), col("start")
    split_size = when(col("path").endswith(".gz"), size + 1).otherwise(split_above)
    split_offsets = sequence(lit(0), greatest(size - 1, lit(0)), split_size)
    splits_df = listing_df.withColumn("start", explode(split_offsets))
    splits_df = zone.deal(
        splits_df.withColumn("end", least(start + split_size, size)), col("end") - start
    )
    lines_df = splits_df.mapInArrow(_read_lines, from_arrow_schema(_LINES_SCHEMA))
    parsed = when(col("line").isNotNull(), col("parsed")).alias("parsed")
    reading = parse_reading(col("fields"))
    return parse_payloads(lines_df, "line").select("path", *HOUR_KEYS, parsed, reading)


def skipped_lines(lines_df: DataFrame) -> DataFrame:
    """Count the unparsed lines per file in the output of `read_json_lines`."""
    return lines_df.groupBy("path").agg(count_if(~col("parsed")).alias("skipped"))


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split, open_raw in iter_file_openers(batches):
        for line in chain(
            [] if split["start"] else [None], _iter_split_lines(split, open_raw)
        ):
            rows.append({**split, "line": line})
            buffered_bytes += len(line or "") + len(split["path"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _LINES_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _LINES_SCHEMA)


def _iter_split_lines(split: dict, open_raw: Opener) -> Iterator[bytes]:
    """Yield the non-blank lines that start within a file split."""
    if plain := decompress_content(split["path"], open_raw):
        with plain() as stream:
            position = split["start"]
            if position:
                stream.seek(position - 1)
                position += len(stream.readline()) - 1
            is_last = split["end"] == split["size_bytes"]
            while (is_last or position < split["end"]) and (line := stream.readline()):
                position += len(line)
                if line.strip(b" \t\r\n"):
                    yield line
