"""Feeds stored as Spark bucketed tables, so merges and joins on the bucket key do not shuffle stored rows."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from showledger.files import Journal, Location
from showledger.functions.values import literal
from showledger.operators.versions import latest_per_key


class BucketedTable:
    """A table of accepted record versions, bucketed and sorted by `key`, with one partition per run.

    Each run appends only its own versions, so updating a record writes one row regardless of table size. All versions
    of a key share a bucket, so Spark can select the latest and join it to any table with the same bucket count
    without a shuffle. The bucket count is fixed by the first run.

    Each session recreates the catalog entry as needed. The journal is the source of truth: it records each run's
    partition once that partition is fully written.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: str,
        version: Sequence[str],
        buckets: int,
    ):
        self._spark = folder.spark
        self._columns = schema.names
        self._key = key
        self._version = version
        self._journal = Journal(folder / "_journal")
        state = self._journal.latest() or {"buckets": buckets, "writes": {}}
        self.buckets: int = state["buckets"]
        self.writes = {
            int(run_no): write_id for run_no, write_id in state["writes"].items()
        }

        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        table_ddl = f"""({columns_ddl}, write string) using parquet partitioned by (write)
            clustered by ({key}) sorted by ({key}) into {self.buckets} buckets location {literal(folder.qualified())}"""
        self._name = f"showledger_{hashlib.sha256(table_ddl.encode()).hexdigest()[:24]}"
        folder.make_folder()
        self._spark.sql(f"create table if not exists {self._name} {table_ddl}")
        if self.writes:
            partition_specs = " ".join(
                f"partition (write = '{write_id}')" for write_id in self.writes.values()
            )
            self._spark.sql(
                f"alter table {self._name} add if not exists {partition_specs}"
            )

    def current(self, before_run: int | None = None) -> DataFrame:
        """Return the latest version of each key, using only runs before `before_run` if it is given."""
        return latest_per_key(
            self._read(self._before(before_run)), [self._key], self._version
        )

    def added_in(self, run_no: int) -> DataFrame:
        return self._read({run_no: self.writes[run_no]})

    def add(self, run_no: int, versions_df: DataFrame) -> None:
        """Write a run's record versions, replacing any earlier attempt of that run. Expects at most one per key."""
        self._commit(
            {
                **self.writes,
                run_no: self._write(versions_df.repartition(self.buckets, self._key)),
            }
        )

    def compact(self, before_run: int) -> None:
        """Compact runs before `before_run` into one partition with the latest version per key, without a shuffle."""
        if len(earlier_writes := self._before(before_run)) > 1:
            later_writes = {
                run_no: write_id
                for run_no, write_id in self.writes.items()
                if run_no not in earlier_writes
            }
            self._commit(
                {
                    max(earlier_writes): self._write(self.current(before_run)),
                    **later_writes,
                }
            )

    def _before(self, before_run: int | None) -> dict[int, str]:
        return {
            run_no: write_id
            for run_no, write_id in self.writes.items()
            if before_run is None or run_no < before_run
        }

    def _read(self, writes: Mapping[int, str]) -> DataFrame:
        return (
            self._spark.table(self._name)
            .filter(col("write").isin(*writes.values()))
            .select(*self._columns)
        )

    def _write(self, df: DataFrame) -> str:
        write_id = f"v{len(self._journal) + 1:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.select(
            *self._columns, lit(write_id).alias("write")
        ).write.partitionBy("write")
        writer.bucketBy(self.buckets, self._key).sortBy(self._key).saveAsTable(
            self._name, "parquet", "append"
        )
        return write_id

    def _commit(self, writes: dict[int, str]) -> None:
        self._journal.append({"buckets": self.buckets, "writes": writes})
        self.writes = writes
