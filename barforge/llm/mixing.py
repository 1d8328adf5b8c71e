"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is x times its size wants x copies of each document. Copies
are whole, so the fraction of x becomes a chance. Chances aren't drawn one by one:
two documents at a time exchange mass, measured in words, until one of them is
certain to be in or out. Each document keeps its expected number of copies, and
the words taken from a source miss its target by less than one document.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.deploy import ship_package
from barforge.llm.corpus import free_name, numbered, read_corpus, stage

#: Weights of the sources in name order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: Times that a source may be repeated at most.
MAX_COPIES = 2.0
#: Documents that one task of the reduction tree takes, about.
GROUP_ROWS = 1_000


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """``source``, ``source_size``, ``n_rows`` and ``target`` for each source.

    ``sizes`` has ``source`` and ``size``. The sources share ``total_share`` of all
    words by weight; what a source cannot take within ``max_copies`` of its size
    goes to the others by weight, until none is above.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    in_order = totals.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex()
    schema = "source string, source_size long, n_rows long, weight double"
    sources = stage(
        spark.createDataFrame(in_order.map(lambda x: (*x[0], weights[x[1] % len(weights)])), schema), "sources"
    )
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit = F.col("source_size") * F.lit(max_copies)
    per_weight, full = -1.0, -1
    while True:  # each step fills one source more at least
        over = F.col("weight") * F.lit(per_weight) >= limit
        state = sources.agg(
            F.sum(F.when(over, 1).otherwise(0)),
            F.sum(F.when(over, limit).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))),
        ).first()
        if state[0] is None or state[0] == full or not state[2]:
            break
        full, per_weight = state[0], (total - state[1]) / state[2]
    share = F.least(limit, F.col("weight") * F.lit(max(0.0, per_weight)))
    return sources.select("source", "source_size", "n_rows", share.alias("target"))


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Pair the documents of a group until at most one chance is left open.

    Large documents come first, so that the open one tends to be small. The draws
    depend on the group and its rows alone, and so repeat on every run.
    """
    rows = rows.sort_values(["size", "doc_id", "row"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    first = rows.iloc[0]
    draw = random.Random(f"{first['source']}/{first['part']}/{len(rows)}/{first['doc_id']}").random
    size, chance = rows["size"].tolist(), rows["chance"].tolist()
    a = 0
    for b in range(1, len(rows)):
        if not 0 < chance[a] < 1:
            a = b
            continue
        if not 0 < chance[b] < 1:
            continue
        # words that can go from b to a, and from a to b
        up = min((1 - chance[a]) * size[a], chance[b] * size[b])
        down = min(chance[a] * size[a], (1 - chance[b]) * size[b])
        moved = up if draw() * (up + down) < down else -down
        chance[a] += moved / size[a]
        chance[b] -= moved / size[b]
        for k in (a, b):
            if min(chance[k], 1 - chance[k]) < 1e-9:
                chance[k] = float(round(chance[k]))
        if chance[a] in (0.0, 1.0):
            a = b
    return rows.assign(chance=chance)


def round_copies(rows: DataFrame) -> DataFrame:
    """Turn ``copies`` (a fraction) of every row into a whole number of copies.

    ``rows`` has ``doc_id``, ``row`` (which tells repeated ids apart), ``source``,
    ``size``, ``n_rows`` (of the source) and ``copies``. Groups of a bounded number of rows are settled in parallel; the
    one document that each leaves open goes to the next level of the tree. The
    last open document of a source goes to the nearer side.
    """
    columns = "doc_id long, row long, source string, size long, part long, parts long, base long, chance double, copies double"
    parts = F.ceil(F.col("n_rows") / GROUP_ROWS)
    level = rows.select(
        "doc_id", "row", "source", "size",
        F.pmod(F.xxhash64("doc_id", "size", F.when(F.col("doc_id").isNull(), F.col("row"))), parts).alias("part"),
        parts.alias("parts"),
        F.floor("copies").alias("base"),
        (F.col("copies") - F.floor("copies")).alias("chance"),
        "copies",
    )
    done = []
    while True:
        level = stage(level.groupBy("source", "part").applyInPandas(settle, columns), "mix")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        if (level.agg(F.max("parts")).first()[0] or 1) <= 1:
            done.append(level)
            break
        last = is_open & (F.col("parts") > 1)
        done.append(level.filter(~last))
        parts = F.ceil(F.col("parts") / GROUP_ROWS)
        level = level.filter(last).withColumn("part", F.floor(F.col("part") / GROUP_ROWS)).withColumn("parts", parts)
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.withColumn("times", (F.col("base") + F.round("chance")).cast("int"))


def word_count(text: str = "text") -> F.Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(documents: DataFrame, row: str | None = None) -> DataFrame:
    """``doc_id``, ``row``, ``source``, ``size``, ``source_size``, ``target`` and ``times``
    (how often the mix repeats the document: 0, 1 or 2) for every row.

    Documents without words carry nothing and are taken 0 times. Rows without a
    source form one source, the last in order. Rows without an id, and rows that
    repeat, are each a document; the column named by ``row`` tells which is which.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    ship_package(documents.sparkSession)
    sizes = stage(documents.select("doc_id", number.alias("row"), "source", word_count().alias("size")), "sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("copies", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rounded = round_copies(rows).select("doc_id", "row", "source", "size", "times")
    return (
        rounded.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "row", "source", "size", "source_size", "target", "times")
    )


def document_mix(spark: SparkSession, table_root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    return mix(read_corpus(spark, table_root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def take_mix(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, columns unchanged.

    Every row counts by itself, also where ids are absent or repeat.
    """
    rows, row = numbered(documents)
    times, copy = free_name(documents, "_times"), free_name(documents, "_copy")
    taken = mix(rows, row).filter("times > 0").select(F.col("row").alias(row), F.col("times").alias(times))
    return (
        rows.join(taken, row)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*documents.columns)
    )
