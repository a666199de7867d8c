"""End-to-end test that runs the CLI commands in sequence on a synthetic raw zone."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from fleetgauge.cli import main
from tests.support.samples import DAY, make_event_json, write_raw_file


def test_end_to_end_from_raw_files_to_reports(spark, tmp_path, capsys):
    dir_names = "raw", "packed", "out", "saved"
    raw_dir, compacted_dir, out_dir, reports_dir = (
        os.path.relpath(tmp_path / name) for name in dir_names
    )
    for value in (1, 2, 3, 99):
        write_raw_file(raw_dir, 5, f"file-{value}", make_event_json(value))
    write_raw_file(
        raw_dir, 6, "renamed", make_event_json(device_id=..., Device_ID="d1")
    )

    assert main(["compact", "--raw", raw_dir, "--to", compacted_dir]) == 0
    assert main(["backfill", "--raw", compacted_dir, "--out", out_dir]) == 1
    assert (
        main(
            ["run-hour", "--time", f"{DAY}T07:00Z", "--raw", raw_dir, "--out", out_dir]
        )
        == 0
    )
    assert (
        main(["send-alerts", "fleetgauge.sources.outbox:log_alert", "--out", out_dir])
        == 0
    )
    assert capsys.readouterr().out.splitlines()[-4:] == [
        f"dt={DAY}/hour=05 anomalies",
        f"dt={DAY}/hour=06 missing_columns device_id",
        "no_data",
        "sent 1, failed 0",
    ]

    assert (
        main(
            [
                "reports",
                "--out",
                out_dir,
                "--to",
                reports_dir,
                "--day",
                DAY,
                "--database",
                "cli",
            ]
        )
        == 0
    )
    assert len(list(Path(reports_dir).iterdir())) == 22
    top_devices = pq.read_table(f"{reports_dir}/top_anomalous_devices").to_pylist()
    assert top_devices == [{"device_id": "d1", "anomaly_count": 1}]
