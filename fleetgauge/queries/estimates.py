"""Approximate queries with known error bounds over the readings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.functions.robust import replace_zero_mad
from fleetgauge.operators import sketches
from fleetgauge.operators.detection import summarize_series, unpivot_flagged
from fleetgauge.queries.inputs import curated, create_store, readings
from fleetgauge.scratch import create_scratch_folder
from fleetgauge.sources.hourly_table import HourlyTable


def approx_detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies using approximate medians for long series.

    Writes the anomalies and returns a summary of each series.
    """
    with_baselines = sketches.with_approximate_baselines(readings(spark, data_dir))
    create_store(spark).anomalies.write(unpivot_flagged(with_baselines))
    summary_df = summarize_series(with_baselines).withColumn(
        "mad", replace_zero_mad(col("mad"))
    )
    return summary_df.withColumnsRenamed(
        {"median": "approx_median", "mad": "approx_mad"}
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly device sketches, then estimate hourly, daily and total counts from them."""
    sketch_df = sketches.build_device_sketches(curated(spark, data_dir))
    table = HourlyTable(
        spark, create_scratch_folder(spark, "sketches"), sketch_df.schema
    )
    table.write(sketch_df)
    return sketches.estimate_active_devices(table.read())


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's daily percentiles per location."""
    return sketches.estimate_sensor_quantiles(readings(spark, data_dir))
