"""What the micro-batches of a stream wrote, each counted once.

A batch that is run again after a crash writes a new folder; readers take one
complete folder for each batch, so nothing has to be deleted first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.parquet(f"{self.root}/{batch_id:012d}-{uuid.uuid4().hex}")

    def _batches(self) -> dict[int, str]:
        """The folder of each complete batch, in order."""
        def path(name: str = ""):
            return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}{name}")
        files = path().getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [x.getPath().getName() for x in files.listStatus(path())] if files.exists(path()) else []
        return {int(x.split("-")[0]): f"{self.root}/{x}" for x in sorted(names) if files.exists(path(f"/{x}/_SUCCESS"))}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        return self._rows([*self._batches().values()])

    def last(self, before: int) -> DataFrame:
        """What the last batch before this one wrote."""
        return self._rows([folder for batch, folder in self._batches().items() if batch < before][-1:])
