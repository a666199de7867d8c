"""Tests for listing, reading and compacting directory trees of synthetic raw files."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from fleetgauge.hours import Hour
from fleetgauge.operators.cleaning import coerce_fields
from fleetgauge.plans.compaction import compact
from fleetgauge.sources.ingest import (
    extract_file_outcomes,
    parse_files,
    read_records,
    extract_records,
)
from fleetgauge.sources.json_lines import read_json_lines, skipped_lines
from fleetgauge.sources.raw_zone import RawZone, filter_hourly_files, iter_file_openers
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.samples import DAY, make_event_json, make_df, write_raw_file

HOUR_FOLDER = f"iot/ingest/dt={DAY}/hour=05"


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw zone"))


def test_raw_zone_and_archive_yield_same_hourly_files(spark, zone):
    names = [
        "a/b/deep.csv",
        "_underscore",
        ".dot/file",
        "sp ace%20*[1]:ü",
        "dt=1/hour=2/x",
    ]
    included_files = [(f"{HOUR_FOLDER}/{name}", name.encode()) for name in names]
    included_files.append((f"{HOUR_FOLDER}/empty", b""))
    excluded_paths = [
        f"{HOUR_FOLDER}/marker/",
        f"iot/ingest/dt={DAY}/hour=5/x",
        f"iot/ingest/dt={DAY}/hour=24/x",
        "iot/ingest/dt=2025-02-30/hour=05/x",
        f"iot/ingest/errors/dt={DAY}/hour=05/x",
    ]
    objects = included_files + [(path, b"") for path in excluded_paths]
    archive_df = make_df(spark, objects, "path string, content binary")
    zone.restore(archive_df)
    expected = sorted((path, DAY, "05", content) for path, content in included_files)
    for files_df in zone.files(), filter_hourly_files(archive_df):
        file_openers = iter_file_openers(files_df.toArrow().to_batches())
        actual = [
            (file["path"], file["dt"], file["hour"], open_file().read())
            for file, open_file in file_openers
        ]
        assert sorted(actual) == expected


def test_listing_skips_only_real_checksum_files(zone):
    contents = {
        "a": "",
        ".a.crc": "crc\0",
        "batch": "",
        ".batch.crc": make_event_json(),
        ".b.crc": "crc\0",
    }
    for name, content in contents.items():
        write_raw_file(zone.root, 5, name, content)
    listed_names = {
        path.rsplit("/", 1)[1]
        for (path,) in collect_sorted_tuples(zone.listing(), "path")
    }
    assert listed_names == set(contents) - {".a.crc"}


def test_all_readers_coerce_values_consistently(zone):
    tokens = ["1.50", "1e3", "12345678.5", "-0", '{"é": [1.50]}', r'"\"Infinity\""']
    lines = [f'{{"device_id": {token}, "sensor_a": {token}}}' for token in tokens]
    write_raw_file(
        zone.root, 5, "odd.jsonl", "\ufeff" + make_event_json(), *lines, " " * (2 << 20)
    )
    expected = collect_sorted_tuples(
        coerce_fields(read_records(zone.files())), "device_id", "sensor_a"
    )
    assert {("1.50", 1.5), ('"Infinity"', None)} < set(expected) and len(
        expected
    ) == len(tokens)
    for split_threshold in 1 << 19, 1 << 30:
        parsed_df = read_json_lines(zone, split_above=split_threshold).filter("parsed")
        assert collect_sorted_tuples(parsed_df, "device_id", "sensor_a") == expected


def test_skipped_line_counts_include_files_without_lines(zone):
    for name, content in {
        "empty.jsonl": "",
        "blank.jsonl": " \n",
        "bad.jsonl.gz": "x",
    }.items():
        write_raw_file(zone.root, 5, name, content)
    assert (
        collect_sorted_tuples(skipped_lines(read_json_lines(zone)), "skipped")
        == [(0,)] * 3
    )


def test_restore_rejects_path_traversal(spark, zone):
    with pytest.raises(PythonException, match="leads out of the raw zone"):
        zone.restore(
            make_df(spark, [("iot/../../x", b"")], "path string, content binary")
        )


def test_reads_only_requested_hours(zone):
    with pytest.raises(FileNotFoundError, match="no raw zone"):
        zone.files()
    Path(zone.root).mkdir()
    assert zone.files().count() == 0
    for hour in (5, 23, 24, 25):
        write_raw_file(zone.root, hour, "f", make_event_json())
    requested_hours = zone.hours(Hour(DAY, "06"), Hour("2025-08-21", "00"))
    assert requested_hours == [(DAY, "23"), ("2025-08-21", "00")]
    assert (
        collect_sorted_tuples(
            zone.files([*requested_hours, Hour(DAY, "07")]), "dt", "hour"
        )
        == requested_hours
    )


def test_record_numbers_are_preserved_in_large_file(zone):
    write_raw_file(
        zone.root, 5, "long", *(f'{{"n": {number}}}' for number in range(1, 12_002))
    )
    parsed_df = parse_files(zone.files())
    assert (
        extract_records(parsed_df).filter("string(record_no) = fields.n").count()
        == 12_001
    )
    assert collect_sorted_tuples(
        extract_file_outcomes(parsed_df), "status", "records"
    ) == [("ok", 12_001)]


def test_fields_are_converted_to_valid_unicode_strings(zone):
    text = r'{"a": "\ud800x", "b": [1.50, null], "c": false, "d": null, "\udc00": 1}'
    write_raw_file(zone.root, 5, "odd", text)
    (record,) = collect_dicts(read_records(zone.files()))
    expected = {"a": "�x", "b": "[1.50,null]", "c": "false", "d": None, "�": "1"}
    assert dict(record["fields"]) == expected


def test_large_json_lines_file_is_split_across_tasks(zone):
    lines = [
        *(make_event_json(value) + "\r" for value in range(200)),
        " ",
        "broken",
        make_event_json() + make_event_json(),
    ]
    for name in "large.jsonl", "_large.jsonl":
        write_raw_file(zone.root, 5, name, *lines)
    lines_df = read_json_lines(zone, split_above=100).withColumn(
        "task", spark_partition_id()
    )
    file_stats_df = lines_df.groupBy("path", "hour").agg(
        F.sum("sensor_a").alias("total"), (count_distinct("task") > 1).alias("split")
    )
    assert collect_sorted_tuples(file_stats_df, "path", "hour", "split", "total") == [
        (f"{HOUR_FOLDER}/_large.jsonl", "05", True, sum(range(200))),
        (f"{HOUR_FOLDER}/large.jsonl", "05", True, sum(range(200))),
    ]
    assert collect_sorted_tuples(skipped_lines(lines_df), "skipped") == [(2,), (2,)]


def test_compaction_preserves_all_fields_and_is_rerunnable(spark, zone, tmp_path):
    records = [
        {"n": number, "nested": {"x": [1.5, "\n"]}, "gone": None}
        for number in range(20)
    ]
    for record in records:
        write_raw_file(
            zone.root, 5, f"{record['n']}.json", json.dumps([record], indent=1)
        )
    write_raw_file(zone.root, 5, "table.csv", "n,gone", "20,")
    write_raw_file(zone.root, 5, "broken.gz", "not an archive")
    target = RawZone(spark, str(tmp_path / "compact"))

    (multi_file_stats,) = collect_dicts(compact(zone, target, file_bytes=300))
    (single_file_stats,) = collect_dicts(compact(zone, target))

    assert 1 < multi_file_stats["output_files"] <= 4
    assert (
        single_file_stats["source_files"],
        single_file_stats["records"],
        single_file_stats["output_files"],
    ) == (21, 21, 1)
    (output_file,) = Path(target.root, HOUR_FOLDER).glob("part-*.gz")
    compacted_records = map(
        json.loads, gzip.decompress(output_file.read_bytes()).splitlines()
    )
    assert sorted(compacted_records, key=lambda record: int(record["n"])) == [
        *records,
        {"n": "20", "gone": None},
    ]
    assert zone.files().count() == 22
    assert read_json_lines(target).filter("parsed").count() == 21


def test_compaction_refuses_to_overwrite_its_source(spark, zone):
    with pytest.raises(ValueError, match="other than"):
        compact(zone, RawZone(spark, f"file://{zone.root}/"))
