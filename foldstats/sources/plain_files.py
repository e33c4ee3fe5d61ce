"""A data source for folders in which every file counts.

Spark's own file sources hide names that start with ``_`` or ``.`` and give no
row for an empty file.  A folder of hit files may hold both, so this source
lists the folder itself and reads each file whole::

    spark.dataSource.register(PlainFiles)
    spark.read.format("plain_files").option("suffix", "_search.tsv").load("/store/human/output")

The folder must be mounted on the driver, which lists it, and on all executors.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FILES_PER_TASK = 2_000


@dataclass
class Files(InputPartition):
    folder: str
    names: list[str]


class PlainFiles(DataSource):
    """``path, modification_time, length, content`` of the files directly in a folder whose names end in ``suffix``."""

    @classmethod
    def name(cls) -> str:
        return "plain_files"

    def schema(self) -> str:
        return "path string, modification_time timestamp, length bigint, content string"

    def reader(self, schema) -> DataSourceReader:
        return PlainFilesReader(self.options["path"], self.options.get("suffix", ""))


class PlainFilesReader(DataSourceReader):
    def __init__(self, folder: str, suffix: str):
        self.folder, self.suffix = folder.removeprefix("file:").rstrip("/"), suffix

    def partitions(self) -> list[Files]:
        with os.scandir(self.folder) as entries:
            names = sorted(e.name for e in entries if e.name.endswith(self.suffix) and e.is_file())
        return [Files(self.folder, names[at : at + FILES_PER_TASK]) for at in range(0, max(len(names), 1), FILES_PER_TASK)]

    def read(self, partition: Files) -> Iterator[tuple]:
        for name in partition.names:
            path = os.path.join(partition.folder, name)
            with open(path, "rb") as file:
                data = file.read()
            written = datetime.datetime.fromtimestamp(os.stat(path).st_mtime, datetime.timezone.utc)
            yield path, written, len(data), data.decode("utf-8", "replace")


def read_plain_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Every file directly in ``folder`` whose name ends in ``suffix``, with its whole text."""
    spark.dataSource.register(PlainFiles)
    return spark.read.format("plain_files").option("suffix", suffix).load(folder)
