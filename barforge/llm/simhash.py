"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other agree in most of their eight
bytes. An inverted index on byte positions finds such pairs: its lists are keyed
by as many positional bytes as a pair is bound to share, so that two fingerprints
meet in a list exactly when their tally of shared bytes reaches that minimum.
A list then holds at most 65,536 different fingerprints for two free bytes,
however many documents there are, and each pair in it is verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.deploy import ship_package
from barforge.llm.components import connected_components
from barforge.llm.corpus import numbered, read_corpus, stage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits; a bit is set where over half of the shingle hashes have it set.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist())],
        dtype="<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long; null counts as empty."""

    def measure(v: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(x.as_py() or b"", shingle_words) for x in v], pa.int64())

    return F.arrow_udf(measure, "long")(F.col(text).cast("binary"))


def _nearest_roots(values: np.ndarray, min_bytes: int, max_bits: int) -> np.ndarray:
    """For each fingerprint of a list the smallest one it is linked to through
    verified pairs of the list; pairs are compared in blocks of rows."""
    root = np.arange(len(values))
    bits = values.view(np.uint64)
    octets = values.view(np.uint8).reshape(-1, 8)
    while True:
        before = root.copy()
        for at in range(0, len(values), 512):
            block = slice(at, at + 512)
            shared = sum((octets[block, k, None] == octets[None, :, k]).astype(np.int8) for k in range(8))
            apart = np.bitwise_count(bits[block, None] ^ bits[None, :])
            linked = (shared >= min_bytes) & (apart <= max_bits)
            root[block] = np.where(linked, root[None, :], len(values)).min(axis=1)
        root = root[root]
        if (root == before).all():
            return values[root]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``fp``, distinct)
    within ``max_bits`` of each other, directly or through others in between."""
    min_bytes = 8 - max_bits  # each differing bit spoils one byte at most
    masks = [sum(0xFF << 8 * k for k in kept) for kept in combinations(range(8), min_bytes)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posts = F.explode(
        F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fp").bitwiseAND(F.lit(m)).alias("octets")) for i, m in enumerate(signed)])
    )
    lists = (
        fingerprints.select("fp", posts.alias("key"))
        .groupBy("key.positions", "key.octets")
        .agg(F.collect_list("fp").alias("fps"))
        .filter(F.size("fps") > 1)
    )

    def verify(v: pa.Array) -> pa.Array:
        return pa.array(
            [_nearest_roots(np.array(x.as_py(), dtype=np.int64), min_bytes, max_bits).tolist() for x in v],
            pa.list_(pa.int64()),
        )

    roots = F.arrow_udf(verify, "array<long>")("fps")
    return (
        lists.select(F.explode(F.arrays_zip("fps", roots.alias("roots"))).alias("x"))
        .select(F.col("x.fps").alias("a"), F.col("x.roots").alias("b"))
        .filter("a <> b")
        .distinct()
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id``, ``fp``, ``group`` and ``component_id`` for every row: the smallest id
    reachable over links of at most ``max_bits`` differing bits. ``group`` is one
    fingerprint of the component. Columns named in ``carry`` are kept.

    Equal fingerprints are collapsed first, so that copies cost one posting.
    Rows without an id get the component of their text, which is null where no
    row of it has an id. Rows that repeat stay repeated.
    """
    ship_package(documents.sparkSession)
    rows = stage(documents.select("doc_id", *carry, fingerprint("text", shingle_words).alias("fp")), "fingerprints")
    classes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(classes.select("fp"), max_bits))
    joined = (
        classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
        .withColumn("root", F.coalesce("component", "fp"))
    )
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = joined.select("fp", "root").join(smallest, "root").select("fp", F.col("root").alias("group"), "component_id")
    return rows.join(members, "fp").select("doc_id", *carry, "fp", "group", "component_id")


def document_duplicates(spark: SparkSession, table_root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(read_corpus(spark, table_root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies, columns unchanged: the one with the
    smallest id, or any one where no row of the group has an id.

    Of rows that repeat, or share the smallest id, one stays.
    """
    rows, row = numbered(documents)
    found = near_duplicates(rows, carry=(row,))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = found.groupBy("group").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(*documents.columns)
