"""The provider's recorded answers as a stream, in the order they were fetched.

Polls record their answers in Parquet files. Spark's own file stream hands out whole
files in the order they were written; this source hands out answers by fetch time,
whichever files hold them, so that consumers see each request's answers in sequence.
A position in the stream is a fetch time: everything up to it has been passed on.
Answers must be recorded before others of a later fetch time are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from barforge.deploy import ship_package
from barforge.schemas import QUOTE_PAYLOADS

FORMAT = "recorded_answers"
ROWS_AT_ONCE = 256  # a payload can take hundreds of kilobytes


@dataclass
class AnswerSlice(InputPartition):
    """One row group of a file, and the fetch times wanted of it (after, up to)."""

    path: str
    row_group: int
    after: int
    until: int


class AnswerReader(DataSourceStreamReader):
    def __init__(self, path: str, until: int | None, columns: list[str]):
        self.path, self.until, self.columns = path, until, columns

    def _groups(self) -> Iterator[tuple[str, int, int, int]]:
        """Every row group with its first and last fetch time, from the files' footers."""
        for file in ds.dataset(self.path, format="parquet").get_fragments():
            for group in file.split_by_row_group():
                (info,) = group.row_groups
                times = info.statistics.get("fetched_at")
                if times:
                    yield file.path, info.id, times["min"], times["max"]

    def initialOffset(self) -> dict:
        return {"fetched_at": -1}

    def latestOffset(self) -> dict:
        last = max((last for *_, last in self._groups()), default=-1)
        return {"fetched_at": last if self.until is None else min(last, self.until)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        after, until = start["fetched_at"], end["fetched_at"]
        return [AnswerSlice(path, group, after, until) for path, group, first, last in self._groups() if first <= until and last > after]

    def read(self, partition: AnswerSlice) -> Iterator[pa.RecordBatch]:
        file = ds.dataset(partition.path, format="parquet")
        (fragment,) = file.get_fragments()
        wanted = (pc.field("fetched_at") > partition.after) & (pc.field("fetched_at") <= partition.until)
        group = fragment.subset(row_group_ids=[partition.row_group])
        yield from group.to_batches(columns=self.columns, filter=wanted, batch_size=ROWS_AT_ONCE)


class RecordedAnswers(DataSource):
    """Options: ``path`` of the recorded answers, and ``until``, the fetch time to stop at."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return QUOTE_PAYLOADS

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        until = self.options.get("until")
        return AnswerReader(self.options["path"], None if until is None else int(until), schema.fieldNames())


def read_answers(spark: SparkSession, path: str, until: int | None = None) -> DataFrame:
    """Stream the answers recorded under ``path``, a folder that all executors share."""
    ship_package(spark)
    spark.dataSource.register(RecordedAnswers)
    reader = spark.readStream.format(FORMAT).option("path", path)
    return (reader if until is None else reader.option("until", until)).load()
