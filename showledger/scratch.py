"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from showledger.files import Location, TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without, and gets a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            TemporaryFolder(Location(spark, tempfile.gettempdir()), "showledger").path
        )
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def create_temp_dir(spark: SparkSession) -> TemporaryFolder:
    """Create an empty directory in shared scratch storage that is deleted when the application exits."""
    return TemporaryFolder(get_checkpoint_dir(spark), "scratch")


def materialize(rows: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it can be reused without recomputation.

    Unlike caching, this survives executor loss, truncates the lineage and gives downstream joins accurate size
    statistics. Pass a new `folder` to be able to delete the data before the application exits.
    """
    path = ((folder or create_temp_dir(rows.sparkSession)) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
