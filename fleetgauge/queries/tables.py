"""Queries that write readings to tables, register them in the catalog, and report on them."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetgauge.hours import Hour, count_by_hour
from fleetgauge.plans import retention
from fleetgauge.plans.curation import write_curated_hours, write_curated_and_anomalies
from fleetgauge.plans.distinct_readings import DistinctReadings
from fleetgauge.plans.report_script import run_reports
from fleetgauge.queries.inputs import (
    DAY,
    EARLIER_DAY,
    LOGICAL_TIME,
    curated,
    create_catalog,
    create_store,
    readings,
)
from fleetgauge.queries.sql_fragments import ANOMALIES, CURATED, unpivot_sensors_sql
from fleetgauge.schema import READINGS_SCHEMA
from fleetgauge.scratch import checkpoint
from fleetgauge.sources.catalog import DEFAULT_DATABASE, Catalog

_BOTH_TABLES = f"""(
    SELECT 'iot_curated' AS table_name, dt, hour FROM {CURATED}
    UNION ALL SELECT 'iot_anomalies', dt, hour FROM {ANOMALIES}
)"""


def _create_tables(
    spark: SparkSession, data_dir: str, query_name: str, database: str | None = None
) -> Catalog:
    """Write and register the curated and anomaly tables.

    Rerunning the query points the same table names at a new location.
    """
    catalog = create_catalog(spark, query_name, database)
    catalog.declare()
    write_curated_and_anomalies(readings(spark, data_dir), catalog.store)
    return catalog


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete readings to the partitioned curated table and read it back."""
    store = create_store(spark)
    write_curated_hours(readings(spark, data_dir), store)
    return store.curated.read().select(*READINGS_SCHEMA.names)


WRITE_CURATED_SQL = f"SELECT * FROM {CURATED}"


def merge_distinct_readings(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge curated readings into a deduplicated table in batches of whole days."""
    curated_df = curated(spark, data_dir)
    table = DistinctReadings(spark, f"{create_store(spark).root}/once")
    days = sorted({hour.dt for hour in count_by_hour(curated_df)})
    for start, end in pairwise(
        sorted({len(days) * i // num_batches for i in range(num_batches + 1)})
    ):
        table.load(curated_df.filter(col("dt").between(days[start], days[end - 1])))
    return table.read()


MERGE_DISTINCT_READINGS_SQL = f"""
    SELECT * EXCLUDE (dt, hour), min(dt) AS dt, min(dt || hour)[11:] AS hour, count(*) AS copies
    FROM {CURATED} GROUP BY ALL
"""


def catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both tables in the default database at new locations and describe them.

    Fails if externally created tables already use these names, leaving those tables unchanged.
    """
    catalog = _create_tables(spark, data_dir, "catalog_setup", DEFAULT_DATABASE)
    catalog.repair_partitions()
    return checkpoint(catalog.describe())


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the partitions discovered in storage and list them with their row counts."""
    catalog = _create_tables(spark, data_dir, "repair_partitions")
    catalog.repair_partitions()
    return checkpoint(catalog.partition_sizes())


REPAIR_PARTITIONS_SQL = f"""
    SELECT table_name, 'dt=' || dt || '/hour=' || hour AS partition, count(*) AS row_count
    FROM {_BOTH_TABLES} GROUP BY ALL
"""


def add_partition(
    spark: SparkSession, data_dir: str, logical_time: str = LOGICAL_TIME
) -> DataFrame:
    """Register one hourly partition in both tables and count their visible partitions and rows."""
    catalog = _create_tables(spark, data_dir, "add_partition")
    catalog.add_partitions([Hour.holding(logical_time)])
    grouped_by_table = checkpoint(catalog.partition_sizes()).groupBy("table_name")
    return grouped_by_table.agg(
        count("*").alias("partitions"), F.sum("row_count").alias("row_count")
    )


ADD_PARTITION_SQL = f"""
    SELECT table_name, 1::BIGINT AS partitions, count(dt) AS row_count
    FROM (SELECT unnest(['iot_curated', 'iot_anomalies']) AS table_name)
    LEFT JOIN (FROM {_BOTH_TABLES} WHERE starts_with('{LOGICAL_TIME}', dt || 'T' || hour))
        USING (table_name)
    GROUP BY table_name
"""


def report_script_run(
    spark: SparkSession, data_dir: str, day: str = DAY, earlier_day: str = EARLIER_DAY
) -> DataFrame:
    """Run all standard reports on the catalog tables, save them, and return their row counts."""
    catalog = _create_tables(spark, data_dir, "report_script_run")
    return run_reports(catalog, day, earlier_day, f"{catalog.store.root}/reports")


def roll_up_and_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up and expire curated rows at two consecutive daily cutoffs; return sensor history."""
    store = create_store(spark)
    write_curated_hours(readings(spark, data_dir), store)
    for cutoff_day in EARLIER_DAY, DAY:
        retention.roll_up_and_expire(spark, store.root, cutoff_day)
    return retention.read_sensor_history(spark, store.root)


ROLL_UP_AND_EXPIRE_SQL = f"""
    SELECT dt, hour, device_id, metric, if(dt < '{DAY}', 'summary', 'detail') AS tier,
        count(*) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
        count(*) FILTER (dt >= '{DAY}') AS detail_rows
    FROM {unpivot_sensors_sql(CURATED)} GROUP BY ALL
"""
