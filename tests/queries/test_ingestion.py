"""Test the ingestion queries against the brute-force reference on the sample raw zone."""

import re
from contextlib import suppress
from datetime import UTC, datetime, timedelta

import pytest

from fleetgauge.queries import ingestion
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts


def _file_extension(file) -> str:
    name = file["path"].rsplit("/", 1)[1].removesuffix(".gz")
    return name[name.rindex(".") :] if "." in name else ""


@pytest.mark.parametrize(
    ("query", "file_format", "suffix"),
    [
        (ingestion.ingest_jsonl, "jsonl", ".jsonl"),
        (ingestion.ingest_json_array, "json_array", ".json"),
        (ingestion.ingest_concatenated_json, "concatenated_json", ""),
        (ingestion.ingest_csv, "csv", ".csv"),
    ],
)
def test_ingest_known_format(spark, data_dir, raw_files, query, file_format, suffix):
    expected = brute_force.records(
        [f for f in raw_files if _file_extension(f) == suffix], file_format
    )
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_ingest_auto(spark, data_dir, raw_records):
    assert_same_rows(ingestion.ingest_auto(spark, data_dir), raw_records)


def test_decode_raw_files(spark, data_dir, raw_files):
    def build_expected_row(file):
        data = brute_force.plain_bytes(file)
        if data is None:
            return dict(
                file, status="bad_gzip", plain_bytes=None, valid_utf8=None, lines=None
            )
        is_valid = data.decode(errors="replace").encode() == data
        line_count = len(brute_force.non_blank_lines(data))
        return dict(
            file,
            status="ok",
            plain_bytes=len(data),
            valid_utf8=is_valid,
            lines=line_count,
        )

    assert_same_rows(
        ingestion.decode_raw_files(spark, data_dir), map(build_expected_row, raw_files)
    )


def test_ingest_report(spark, data_dir, raw_files):
    def build_expected_row(file):
        data = brute_force.plain_bytes(file)
        records = brute_force.records([file])
        file_format = records[0]["format"] if records else None
        failure = (
            "empty"
            if not file["content"]
            else "bad_gzip" if data is None else "no_records"
        )
        skipped = (
            len(brute_force.non_blank_lines(data)) - len(records)
            if file_format == "jsonl"
            else 0
        )
        status = "ok" if records else failure
        return dict(
            file,
            status=status,
            format=file_format,
            records=len(records),
            skipped=skipped,
        )

    assert_same_rows(
        ingestion.ingest_report(spark, data_dir), map(build_expected_row, raw_files)
    )


def test_field_drift_by_hour(spark, data_dir, raw_records):
    expected = []
    for (dt, hour), records in brute_force.group_by(raw_records, "dt", "hour").items():
        for field in {
            *brute_force.REQUIRED_FIELDS,
            *(name for row in records for name in row["fields"]),
        }:
            paths = [row["path"] for row in records if field in row["fields"]]
            counts = {
                "records": len(paths),
                "files": len(set(paths)),
                "hour_records": len(records),
            }
            is_required = field in brute_force.REQUIRED_FIELDS
            expected.append(
                dict(counts, dt=dt, hour=hour, field=field, is_required=is_required)
            )
    assert_same_rows(ingestion.field_drift_by_hour(spark, data_dir), expected)


def test_compact_raw_files(spark, data_dir, raw_records):
    expected = [
        {
            "dt": dt,
            "hour": hour,
            "source_files": len({row["path"] for row in records}),
            "records": len(records),
            "complete_records": sum(map(brute_force.is_complete, records)),
        }
        for (dt, hour), records in brute_force.group_by(
            raw_records, "dt", "hour"
        ).items()
    ]
    report = ingestion.compact_raw_files(spark, data_dir)
    assert_same_rows(report.drop("output_files"), expected)
    assert {row["output_files"] for row in collect_dicts(report)} == {1}


def _recover_timestamp(text: str) -> tuple:
    if timestamp := brute_force.to_time(text):
        return timestamp, "iso"
    for digits, unit in {10: "seconds", 13: "millis", 19: "nanos"}.items():
        if re.fullmatch(f"[0-9]{{{digits}}}", text):
            elapsed = timedelta(microseconds=int(text) * 10**16 // 10**digits)
            return datetime.fromtimestamp(0, UTC) + elapsed, f"epoch_{unit}"
    for name, fmt in {
        "month_first": "%m/%d/%Y %H:%M",
        "day_first": "%d/%m/%Y %H:%M",
    }.items():
        with suppress(ValueError):
            if (timestamp := datetime.strptime(text, fmt)).strftime(fmt) == text:
                return timestamp.replace(tzinfo=UTC), name
    return None, None


def test_recover_timestamps(spark, data_dir, sql):
    expected = collect_dicts(
        sql("SELECT timestamp AS timestamp_text, * FROM text_records")
    )
    for row in expected:
        row["timestamp"], row["time_format"] = _recover_timestamp(
            (row["timestamp"] or "").strip(" ")
        )
    assert {"iso", "epoch_seconds", None} <= {row["time_format"] for row in expected}
    assert_same_rows(ingestion.recover_timestamps(spark, data_dir), expected)
