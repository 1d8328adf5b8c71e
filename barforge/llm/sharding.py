"""Sharding documents by a weighted hash tree of regions, racks and shards.

A document descends the tree from the top. At each level every child draws a
number for it, an exponential variate from a hash of the document and the child's
place, divided by the weight below the child; the smallest draw wins. Only the
draws on the way down are made. Where a weight changes, documents move into, out
of or within the region whose weight changed, and between all others none moves.
A shard that opens a region of its own takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.corpus import read_corpus, stage

SHARDS = 16
RACKS_PER_REGION = 2
SHARDS_PER_RACK = 4
#: Rows that one task numbers, about.
ROWS_PER_RUN = 50_000


def shard_tree(shards: int, racks: int = RACKS_PER_REGION, width: int = SHARDS_PER_RACK) -> list[list[list[int]]]:
    """Regions of racks of shard numbers; the last ones may be partly filled."""
    all_racks = [list(range(i, min(i + width, shards))) for i in range(0, shards, width)]
    return [all_racks[i : i + racks] for i in range(0, len(all_racks), racks)]


def _descend(key: Column, tree: list, weights: Sequence[float], path: tuple[int, ...] = ()) -> Column:
    """The shard below ``tree`` that the key gets to; ``path`` is the way to ``tree``."""

    def total(node: list | int) -> float:
        return sum(map(total, node)) if isinstance(node, list) else weights[node]

    open_ = [(i, child) for i, child in enumerate(tree) if total(child) > 0]
    below = [_descend(key, c, weights, (*path, i)) if isinstance(c, list) else F.lit(c) for i, c in open_]
    if len(open_) == 1:
        return below[0]
    draws = []
    for i, child in open_:
        place = F.lit("/".join(map(str, (*path, i))))
        fraction = (F.shiftrightunsigned(F.xxhash64(key, place), 11).cast("double") + 0.5) / float(2**53)
        draws.append(F.struct((-F.log(fraction) / total(child)).alias("draw"), F.lit(i).alias("child")))
    # the draws are made once, bound to a name, and one branch is followed
    return F.element_at(
        F.transform(
            F.array(F.least(*draws)["child"]),
            lambda chosen: F.coalesce(*[F.when(chosen == i, shard) for (i, _), shard in zip(open_, below)]),
        ),
        1,
    )


def shard_of(key: str, shards: int, weights: Sequence[float] | None = None) -> Column:
    """The shard of a key among ``shards``, which have equal weight by default.

    Shards of weight 0 get nothing. A null key is a key like any other.
    """
    return _descend(F.col(key), shard_tree(shards), weights or [1.0] * shards)


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each value of ``group``.

    Rows of a group are dealt to runs by hash; each run is numbered by itself and
    moved by the sizes of the runs before it, so no task sees a whole group.
    ``rows`` is read twice and should be stored.
    """
    from pyspark.sql import Window

    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    dealt = rows.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)).cast("int"))
    before = (
        dealt.groupBy(group, "_run")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(Window.partitionBy(group).orderBy("_run")) - F.col("_rows"))
        .drop("_rows")
    )
    place = F.row_number().over(Window.partitionBy(group, "_run").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(before, [group, "_run"])
        .withColumn(name, F.col("_before") + F.col("_place"))
        .drop("_run", "_place", "_before")
    )


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document by its id: ``doc_id``, ``size`` (bytes of the text
    plus 1), ``text_crc32``, ``shard``, ``slot`` (its place in the shard) and
    ``grown_shard``, its shard if there were one more.

    Null texts count as empty, and rows that repeat an id share its shard.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of("doc_id", shards).alias("shard"),
        shard_of("doc_id", shards + 1).alias("grown_shard"),
    )
    return number_rows(stage(placed, "shards"), "shard", ["doc_id", "text_crc32", "size"], "slot")


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one Parquet folder per shard, ``shard=<number>``."""
    documents.withColumn("shard", shard_of("doc_id", shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, table_root: str) -> DataFrame:
    """Where every document goes when the corpus is split into 16 shards."""
    placed = assign_shards(read_corpus(spark, table_root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
