from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from fleetgauge.llm import frames


def test_load_or_compute_runs_once_and_deletes_staged_files(spark, tmp_path):
    staged_dfs = []

    def compute():
        staged_dfs.append(frames.stage(spark.range(3), "numbers"))
        return staged_dfs[-1]

    # Simulate an attempt that failed before writing its success marker.
    (tmp_path / "0").mkdir()
    (tmp_path / "0" / "part-0.parquet").write_bytes(b"PAR1")
    for _ in range(2):
        result_df = frames.load_or_compute(spark, str(tmp_path), compute)
        assert sorted(row.id for row in result_df.collect()) == [0, 1, 2]
    (staged_df,) = staged_dfs
    assert {Path(urlparse(file).path).exists() for file in staged_df.inputFiles()} == {
        False
    }
    assert (tmp_path / "0" / "part-0.parquet").exists()


def test_groups_sharing_a_partition_are_processed_separately(spark, monkeypatch):
    def count_rows(group):
        return pa.table({"rows": [group.num_rows]})

    monkeypatch.setattr(frames, "MAX_TASKS", 2)
    groups = frames.repartition_and_group(
        spark.range(100).selectExpr("id % 20 AS key"), 10**7, "key"
    )
    counts_df = groups.applyInArrow(count_rows, "rows long").select(
        "rows", spark_partition_id()
    )
    sizes, partition_ids = zip(*counts_df.collect())
    assert sizes == (5,) * 20 and set(partition_ids) == {0, 1}
