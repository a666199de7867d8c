"""Run all standard reports against the catalog tables and save the results for dashboards."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from fleetgauge.operators import reports
from fleetgauge.schema import ANOMALY_TABLE, CURATED_TABLE
from fleetgauge.session import scan_partition_sizing
from fleetgauge.sources.catalog import Catalog

# Most reports end in a few small stages, so run several concurrently to keep the cluster busy.
MAX_CONCURRENT_REPORTS = 6


def build_reports(
    curated: DataFrame, anomalies: DataFrame, day: str, earlier_day: str
) -> dict[str, DataFrame]:
    """Return all standard reports keyed by name, in dashboard order."""
    return {
        "recent_readings": reports.recent_readings(curated, day),
        "recent_anomalies": reports.recent_anomalies(anomalies, day),
        "daily_record_counts": reports.daily_record_counts(curated),
        "anomalies_by_hour": reports.anomalies_by_hour(anomalies, day),
        "top_anomalous_devices": reports.top_anomalous_devices(anomalies, day),
        "anomalies_by_metric": reports.anomalies_by_metric(anomalies, day),
        "most_severe_anomalies": reports.most_severe_anomalies(anomalies, day),
        "hourly_anomaly_trend": reports.hourly_anomaly_trend(anomalies, earlier_day),
        "daily_anomaly_summary": reports.daily_anomaly_summary(anomalies),
        "device_health": reports.device_health(curated, anomalies, day),
        "silent_devices": reports.silent_devices(curated, earlier_day, day),
        "sensor_distribution": reports.sensor_distribution(curated, earlier_day),
        "severity_distribution": reports.severity_distribution(anomalies, day),
        "anomaly_timeseries": reports.anomaly_timeseries(anomalies, day),
        "sensor_timeseries": reports.sensor_timeseries(curated, day),
        "total_anomalies": reports.total_anomalies(anomalies, day),
        "active_devices": reports.active_devices(curated, day),
        "average_severity": reports.average_severity(anomalies, day),
        "recent_critical_anomalies": reports.recent_critical_anomalies(anomalies, day),
        "table_row_counts": reports.table_row_counts(curated, anomalies, day),
        "data_quality": reports.data_quality(curated, day),
        "partition_volume": reports.partition_volume(curated),
    }


def run_reports(
    catalog: Catalog, day: str, earlier_day: str, out_root: str
) -> DataFrame:
    """Write each report as Parquet to `out_root/<name>`, overwriting any previous result.

    Returns:
        `(report, position, row_count)`, with row counts observed during the write.
    """
    spark = catalog.store.spark
    catalog.declare()
    catalog.repair_partitions()
    tables = catalog.table(CURATED_TABLE), catalog.table(ANOMALY_TABLE)
    report_dfs = build_reports(*tables, day, earlier_day)
    day_rows = reports.filter_on_day(catalog.table(CURATED_TABLE), day).count()

    def write_report(name: str) -> int:
        observation = Observation()
        observed_df = report_dfs[name].observe(observation, count("*").alias("rows"))
        observed_df.write.mode("overwrite").parquet(f"{out_root}/{name}")
        return observation.get["rows"]

    with scan_partition_sizing(spark, day_rows), ThreadPoolExecutor(
        MAX_CONCURRENT_REPORTS
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in report_dfs
        ]
    summary = {
        "report": list(report_dfs),
        "position": pa.array(range(1, len(report_dfs) + 1), pa.int32()),
        "row_count": [future.result() for future in futures],
    }
    return spark.createDataFrame(pa.table(summary))
