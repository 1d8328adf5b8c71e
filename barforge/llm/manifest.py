"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a group (a document's source) form a tree of
runs of sixteen, and the groups' roots form another one above them.

Leaves take their places by id without being sorted: a bitmap of the ids of each
group, kept as its non-empty words, has a directory of bit counts, and the rank of
an id in it is the place of its leaf. Nodes then meet in arrays of 256 slots, which
are reduced two levels at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.corpus import stage
from barforge.llm.numbering import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
BLOCK_BITS = 8  # a block is a run of runs
_WORD_BITS = 6
#: Directory levels above the words; a window sorts at most 2 ** 20 entries.
_DIRECTORY_BITS = (20, 20)


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 byte count, a colon and its value,
    or a hyphen where it is null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def _with_counts_before(nodes: DataFrame, widths: tuple[int, ...] = _DIRECTORY_BITS) -> DataFrame:
    """Add to nodes (``tree``, ``key``, ``n``) how many rows of their tree have
    smaller keys (``before``) and how many there are (``total``)."""
    if not widths:
        tree = Window.partitionBy("tree")
        return nodes.withColumn("before", F.sum("n").over(tree.orderBy("key")) - F.col("n")).withColumn("total", F.sum("n").over(tree))
    up = F.shiftright("key", widths[0])
    parents = _with_counts_before(nodes.groupBy("tree", up.alias("key")).agg(F.sum("n").alias("n")), widths[1:])
    parents = parents.select("tree", F.col("key").alias("up"), F.col("before").alias("above"), "total")
    inside = F.sum("n").over(Window.partitionBy("tree", "up").orderBy("key")) - F.col("n")
    return nodes.withColumn("up", up).withColumn("inside", inside).join(parents, ["tree", "up"]).withColumn("before", F.col("above") + F.col("inside")).drop("up", "inside", "above")


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add to leaves (``tree``, ``id``, ``leaf``) their place ``pos`` in the tree, in
    ascending order of id, and the tree's number of leaves ``n``.

    Leaves without an id come first. Leaves that share an id stand side by side in
    the order of their digests.
    """
    word = F.coalesce(F.shiftright("id", _WORD_BITS), F.lit(-(1 << 57) - 1))
    bit = F.coalesce(F.col("id").bitwiseAND(F.lit((1 << _WORD_BITS) - 1)), F.lit(0)).cast("int")
    leaves = leaves.withColumn("key", word).withColumn("bit", bit)
    ids = leaves.groupBy("tree", "key", "bit").agg(F.count("*").alias("rows"))
    words = ids.groupBy("tree", "key").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits"),
        F.sum("rows").alias("n"),
        F.collect_list(F.when(F.col("rows") > 1, F.struct("bit", (F.col("rows") - 1).alias("more")))).alias("repeats"),
    )
    words = stage(words, "id-bitmaps")
    directory = _with_counts_before(words.select("tree", "key", "n")).drop("n")
    found = leaves.join(words.drop("n").join(directory, ["tree", "key"]), ["tree", "key"])
    smaller = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    rank = F.col("before") + smaller
    columns = [*[c for c in leaves.columns if c not in ("key", "bit")], F.col("total").alias("n")]
    if words.filter(F.size("repeats") > 0).isEmpty():
        return found.select(*columns, rank.alias("pos"))
    rank += F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + F.when(r["bit"] < F.col("bit"), r["more"]).otherwise(0))
    found = found.withColumn("rank", rank).withColumn("repeated", F.exists("repeats", lambda r: r["bit"] == F.col("bit")))
    found = stage(found.select(*columns, "rank", "repeated"), "places")
    numbered = number_rows(found.filter("repeated"), "tree", "rank", "leaf", F.monotonically_increasing_id())
    first = numbered.groupBy("tree", "rank").agg(F.min("number").alias("first"))
    copies = numbered.join(first, ["tree", "rank"]).withColumn("pos", F.col("rank") + F.col("number") - F.col("first"))
    return copies.drop("rank", "repeated", "number", "first").unionByName(
        found.filter("not repeated").withColumnRenamed("rank", "pos").drop("repeated")
    )


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _into_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``pos``, ``n``, ``node`` and others) in arrays of 256 slots,
    with the digests of the block's runs and of the block."""
    others = [c for c in nodes.columns if c not in ("tree", "pos", "n")]
    slots = F.array_sort(F.collect_list(F.struct("pos", *others)))
    blocks = nodes.groupBy("tree", "n", F.shiftright("pos", BLOCK_BITS).alias("block")).agg(slots.alias("slots"))
    runs = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("slots") - 1) / RUN).cast("int")),
        lambda i: F.sha2(_joined(F.slice("slots.node", i * RUN + 1, RUN)), 256),
    )
    whole = F.when(F.col("n") == 1, F.col("slots")[0]["node"]).when(F.col("n") <= RUN, F.col("runs")[0]).otherwise(F.sha2(_joined(F.col("runs")), 256))
    return stage(blocks.withColumn("runs", runs).withColumn("whole", whole), "manifest-nodes")


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce the nodes of all trees to one each: the blocks of every step from the
    leaves up, and the roots (``tree``, ``node``)."""
    steps = []
    while True:
        steps.append(_into_blocks(nodes))
        blocks_of_tree = F.ceil(F.col("n") / (1 << BLOCK_BITS)).cast("long")
        nodes = steps[-1].select("tree", F.col("block").alias("pos"), blocks_of_tree.alias("n"), F.col("whole").alias("node"))
        if (nodes.agg(F.max("n")).first()[0] or 1) == 1:
            return steps, nodes.select("tree", "node")


def _around(nodes: Column, i: Column) -> Column:
    """The nodes before and after the one at ``i`` (from 0), as texts."""
    return F.struct(_joined(F.slice(nodes, 1, i)).alias("before"), _joined(F.slice(nodes, i + 2, RUN)).alias("after"))


def trace(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The siblings on the way from every leaf to the top: ``path`` has one entry for
    each level. ``tops`` gives each tree's path above its root; its other columns,
    and those of the leaves, are passed on."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(steps):
        carried = [c for c in above.columns if c not in ("tree", "block", "path", "slot")]
        slots = blocks.join(above, ["tree", "block"]).select(
            "tree", "n", "runs", "path", *carried, F.col("slots.node").alias("nodes"), F.posexplode("slots").alias("i", "slot")
        )
        run = F.floor(F.col("i") / RUN).cast("int")
        near = _around(F.slice("nodes", run * RUN + 1, RUN), F.col("i") % RUN)
        siblings = F.when(F.col("n") > RUN, F.array(near, _around(F.col("runs"), run))).when(F.col("n") > 1, F.array(near))
        path = F.concat(F.coalesce(siblings, F.slice("path", 1, 0)), "path")
        above = slots.select("tree", F.col("slot.pos").alias("block"), path.alias("path"), *carried, "slot")
    leaf = [f.name for f in above.schema["slot"].dataType if f.name != "pos"]
    return above.select("tree", "path", *carried, *[F.col("slot")[c].alias(c) for c in leaf])


def fold(path: str, node: str) -> Column:
    """The root that a node and the siblings on its path lead to."""
    return F.aggregate(path, F.col(node), lambda x, level: digest(level["before"], x, level["after"]))


def prove(documents: DataFrame, received: str | None = None, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The manifest's leaf, subroot, root and proof for every row, and whether the
    row as ``received`` still leads to the root.

    ``fields`` names the columns under the digest: the id, the group, and the rest,
    of which the last is the content. ``received`` names a column with the content
    as it arrived; without it the rows are checked as they are. Returned are the id
    column, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a digest of all
    siblings on the way to the root), ``folded_root`` and ``verified``.

    Nulls are values of their own. Every row is a leaf, repeated ones and those
    without an id too. Other columns play no part. An empty table has no rows here.
    """
    key, group, *_, content = fields
    leaf = leaf_digest(*[F.col(c) for c in fields])
    arrived = F.col("leaf")
    if received:
        changed = leaf_digest(*[F.col(received if c == content else c) for c in fields])
        arrived = F.when(F.col(received).eqNullSafe(F.col(content)), F.col("leaf")).otherwise(changed)
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))  # no group comes first
    leaves = documents.withColumn("leaf", leaf).select(tree.alias("tree"), F.col(key).cast("long").alias("id"), "leaf", arrived.alias("arrived"))
    leaves = stage(leaves, "leaves")
    steps, subroots = grow(place_leaves(leaves).withColumnRenamed("leaf", "node"))

    groups = number_rows(subroots.select(F.col("tree").alias("group"), "node"), "group", name="pos")
    top_steps, roots = grow(groups.select(F.lit("").alias("tree"), "pos", F.lit(subroots.count()).alias("n"), "node", "group"))
    start = F.array().cast("array<struct<before: string, after: string>>")
    tops = trace(top_steps, roots.select("tree", F.col("node").alias("root"), start.alias("path")))
    tops = tops.select(F.col("group").alias("tree"), "path", "root", F.col("node").alias("subroot"))

    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return (
        trace(steps, stage(tops, "subroots"))
        .select(
            F.col("id").alias(key), F.col("node").alias("leaf"), "subroot", "root",
            F.sha2(siblings, 256).alias("proof_sha256"), fold("path", "arrived").alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
