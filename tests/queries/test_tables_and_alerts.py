"""Test the catalog, report, alert, encoding and outlier removal queries on the sample readings."""

import json

from fleetgauge.queries import detection, publishing, reports, tables
from fleetgauge.queries.sql_fragments import ANOMALIES, CURATED
from fleetgauge.schema import READING_FIELDS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts

TYPE_NAMES = {"double": "double", "string": "string"}


def test_catalog_setup(spark, data_dir, sql):
    expected = [
        {
            "table_name": name,
            "column_name": field.name,
            "position": position,
            "data_type": TYPE_NAMES.get(str(field.type), "timestamp"),
            "is_partition": field.name in ("dt", "hour"),
            "filled_rows": len(table) - table[field.name].null_count,
        }
        for name, table in {
            "iot_curated": sql(CURATED),
            "iot_anomalies": sql(ANOMALIES),
        }.items()
        for position, field in enumerate(table.schema, start=1)
    ]
    assert len(expected) == 19
    assert_same_rows(tables.catalog_setup(spark, data_dir), expected)


def test_report_script_run(spark, data_dir, sql):
    saved_reports = collect_dicts(tables.report_script_run(spark, data_dir))
    assert [row["position"] for row in saved_reports] == list(range(1, 23))
    for row in saved_reports:
        statement = getattr(reports, f"{row['report'].upper()}_SQL")
        if row["report"] == "data_quality":
            statement = statement.replace("FROM readings", f"FROM {CURATED}")
        assert row["row_count"] == len(sql(statement)), row["report"]


def test_alert_outbox(spark, data_dir, reading_rows):
    outbox_rows = collect_dicts(detection.alert_outbox(spark, data_dir))
    assert_same_rows(
        brute_force.alerts(brute_force.anomalies(reading_rows)), outbox_rows
    )
    for alert in outbox_rows:
        message = json.loads(alert["message"])
        top_devices = ",".join(
            f"{device}={count}" for device, count in message["top_devices"].items()
        )
        assert (
            alert["alert_hour"]
            == message["hour"]
            == f"{alert['dt']}T{alert['hour']}:00:00Z"
        )
        assert alert["subject"] == f"IoT anomalies detected: {message['count']} rows"
        assert alert["output_uri"] == message["output_uri"]
        assert alert["output_uri"].endswith(
            f"iot/anomalies/dt={alert['dt']}/hour={alert['hour']}/"
        )
        assert alert["threshold"] == message["threshold"] == 3.5
        assert alert["max_abs_robust_z"] == float(message["max_abs_robust_z"])
        assert (alert["count"], alert["top_devices"]) == (message["count"], top_devices)


def test_alert_redelivery(spark, data_dir, reading_rows):
    expected = []
    for alert in brute_force.alerts(brute_force.anomalies(reading_rows)):
        failed_attempts = int(alert["hour"]) % 4
        counts = dict(
            attempts=min(failed_attempts + 1, 3), deliveries=int(failed_attempts < 3)
        )
        subject = f"IoT anomalies detected: {alert['count']} rows"
        status = "delivered" if failed_attempts < 3 else "pending"
        expected.append(dict(alert | counts, subject=subject, status=status))
    assert_same_rows(detection.alert_redelivery(spark, data_dir), expected)


def test_publish_to_alerts(spark, data_dir, reading_rows):
    expected = []
    for (dt, hour), rows in brute_force.group_by(reading_rows, "dt", "hour").items():
        sent_rows = [row for row in rows if 0 < len(row["device_id"] or "") <= 256]
        pipeline_anomalies = brute_force.anomalies(sent_rows)
        table_anomalies = brute_force.anomalies(rows)
        (alert,) = brute_force.alerts(pipeline_anomalies) or [
            dict(max_abs_robust_z=None, top_devices=None)
        ]
        counts = {
            "sent": len(sent_rows),
            "failed": len(rows) - len(sent_rows),
            "curated_rows": sum(map(brute_force.is_complete, sent_rows)),
            "anomaly_rows": len(pipeline_anomalies),
            "alerts": min(len(pipeline_anomalies), 1),
            "table_anomaly_rows": len(table_anomalies),
            "only_in_table": len(table_anomalies) - len(pipeline_anomalies),
            "only_in_chain": 0,
        }
        expected.append(dict(alert | counts, dt=dt, hour=hour))
    assert_same_rows(publishing.publish_to_alerts(spark, data_dir), expected)


def test_encode_keyed_json_round_trip(spark, data_dir, reading_rows):
    decoded = []
    for record in collect_dicts(publishing.encode_keyed_json(spark, data_dir)):
        fields = json.loads(record["value"])
        assert tuple(fields) == READING_FIELDS
        assert record["key"] == fields["device_id"]
        assert "\n" not in record["value"]
        sensors = {
            name: float(fields[name]) for name in brute_force.SENSORS if fields[name]
        }
        decoded.append(
            {**fields, **sensors, "timestamp": brute_force.to_time(fields["timestamp"])}
        )
    assert_same_rows(decoded, reading_rows)


def test_iterative_outlier_removal(spark, data_dir, finite_series):
    expected = [
        dict(
            zip(("dt", "hour", "device_id", "metric"), key),
            **brute_force.remove_outliers_iteratively(values),
        )
        for key, values in finite_series.items()
    ]
    assert_same_rows(detection.iterative_outlier_peeling(spark, data_dir), expected)
