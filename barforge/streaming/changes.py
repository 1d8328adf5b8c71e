"""Bars that are new or changed since earlier polls.

Polls overlap, so most bars arrive many times unchanged. Each micro-batch of answers
is compared with the latest version of its bars, and only differences are passed on.
What was passed on is also the memory: the last row written for a bar holds the values
it had when it was last seen.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.operators import normalize
from barforge.plans.storage import exists, key_filter, stage
from barforge.schemas import BAR_KEY, OHLCV_COLUMNS
from barforge.sources.answer_stream import read_answers

CHANGE_COLUMNS = ["object_key", "fetched_at", *BAR_KEY, *OHLCV_COLUMNS, "change"]
CHANGES = (
    "object_key string, fetched_at long, symbol string, trade_timestamp timestamp_ntz, "
    "open double, high double, low double, close double, volume long, change string, batch long"
)
#: Of several versions of a bar in one answer the greatest counts, compared in this order.
_VERSION = ["volume", "close", "high", "low", "open"]


def answered_bars(answers: DataFrame) -> DataFrame:
    """One row per answer and bar: ``object_key``, ``fetched_at``, the bar's key and
    its values as the struct ``bar``."""
    bars = F.inline(normalize.only_usable(normalize.bars_column()))
    rows = key_filter(normalize.parse(answers).select("object_key", "fetched_at", bars), BAR_KEY)
    return rows.groupBy("object_key", "fetched_at", *BAR_KEY).agg(F.max(F.struct(*_VERSION)).alias("bar"))


def changed_bars(bars: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The bars (as ``answered_bars`` gives them) that are ``new`` or ``changed``
    against the answer before that held them; ``known`` has the last version of bars
    from earlier answers. Null equals null and NaN equals NaN."""
    rows = bars.withColumn("known", F.lit(False))
    if known is not None:
        rows = rows.unionByName(known.withColumn("known", F.lit(True)))
    before = F.lag("bar").over(Window.partitionBy(*BAR_KEY).orderBy(F.desc("known"), "fetched_at", "object_key"))
    rows = rows.withColumn("before", before)
    same = reduce(and_, [F.col(f"bar.{c}").eqNullSafe(F.col(f"before.{c}")) for c in OHLCV_COLUMNS])
    change = F.when(F.col("before").isNull(), "new").when(~same, "changed")
    found = rows.withColumn("change", change).filter(~F.col("known") & F.col("change").isNotNull())
    return found.select("object_key", "fetched_at", *BAR_KEY, *[f"bar.{c}" for c in OHLCV_COLUMNS], "change")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(path).select(*CHANGE_COLUMNS)


def _last_versions(spark: SparkSession, path: str, batch: int, bars: DataFrame) -> DataFrame | None:
    """The last version that earlier micro-batches passed on, of bars in the time span
    of these; files are sorted by bar time, so that others are skipped."""
    first, last = bars.agg(F.min("trade_timestamp"), F.max("trade_timestamp")).first()
    if first is None or not exists(spark, path):
        return None
    earlier = spark.read.schema(CHANGES).parquet(path).filter((F.col("batch") < batch) & F.col("trade_timestamp").between(first, last))
    latest = F.max(F.struct("fetched_at", "object_key", F.struct(*_VERSION).alias("bar"))).alias("latest")
    return earlier.groupBy(*BAR_KEY).agg(latest).select(*BAR_KEY, "latest.*")


def follow_changes(spark: SparkSession, answers: str, path: str, checkpoint: str, until: int | None = None) -> None:
    """Pass on what changed in the answers recorded since the last call, or in those
    fetched up to ``until``, and stop.

    The checkpoint holds the position in the answers. A micro-batch writes its own
    folder and reads only earlier ones, so one that is repeated after a stop replaces
    what it had written.
    """

    def write(batch: DataFrame, number: int) -> None:
        bars = stage(answered_bars(batch))
        found = changed_bars(bars, _last_versions(spark, path, number, bars))
        found.sortWithinPartitions("trade_timestamp").write.mode("overwrite").parquet(f"{path}/batch={number}")

    query = (
        read_answers(spark, answers, until)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
