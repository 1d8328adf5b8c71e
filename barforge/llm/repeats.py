"""Passages that occur more than once anywhere in a corpus, to the byte.

Comparing all suffixes of a corpus is out of reach, so a difference cover picks
which to compare: positions are sampled so that any two, moved along together,
are both sampled within one period. Two equal passages therefore share a sampled
suffix with an equal beginning. Sampled suffixes are named by their first bytes,
names are sorted in ranges, and equal neighbours show where passages may repeat.
There the remaining suffixes are named by the full passage length and sorted in
the same way, which settles each start exactly.

Names are 64-bit hashes; two different passages share one with a chance of about
one in 10**19.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.deploy import ship_package
from barforge.llm.corpus import read_corpus, stage

PASSAGE_BYTES = 400
PERIOD = 133
#: Every difference modulo the period occurs between two of these.
COVER = (1, 8, 9, 11, 25, 37, 69, 88, 94, 99, 103, 121)
#: Names that one task sorts, about.
NAMES_PER_RANGE = 2_000_000

#: Names that a task holds at a time, about.
NAMES_PER_BATCH = 1_000_000

#: Bytes whose sums are taken at a time; these fit a core's cache.
_SEGMENT = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP = _powers(_BASE, _SEGMENT + PASSAGE_BYTES)
_DOWN = _powers(pow(_BASE, -1, 2**64), _SEGMENT)


def names_at(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name of the ``length`` bytes from each start (sorted, all inside)."""
    out = np.empty(len(starts), dtype=np.uint64)
    for at in range(0, len(text), _SEGMENT):
        a, b = np.searchsorted(starts, (at, at + _SEGMENT))
        if a == b:
            continue
        here = text[at : at + _SEGMENT + length]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[here] * _UP[: len(here)])))
        first = starts[a:b] - at
        out[a:b] = (sums[first + length] - sums[first]) * _DOWN[first]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def sampled_starts(n: int, length: int) -> np.ndarray:
    """Positions of the difference cover from which ``length`` bytes follow."""
    periods = np.arange(0, max(0, n - length + 1), PERIOD)[:, None] + np.array(COVER)
    starts = periods.ravel()
    return starts[starts <= n - length]


def starts_near(sampled: np.ndarray, n: int, length: int) -> np.ndarray:
    """Starts of all passages that hold one of the sampled positions."""
    edge = np.zeros(n + 2, dtype=np.int32)
    np.add.at(edge, np.maximum(0, sampled - PERIOD + 1), 1)
    np.add.at(edge, sampled + 1, -1)
    return np.flatnonzero(np.cumsum(edge)[: max(0, n - length + 1)] > 0)


def _give_back() -> None:
    """Return freed memory to the system; else workers keep the most they ever used."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


#: Places are packed: ``docs`` numbers the documents of a batch, ``counts`` says how many places each has.
#: Their ``ids`` and ``hashes`` are in one row a batch, or each range would get them again.
PACKED = ("places", "docs", "counts", "ids", "hashes")
NAMED = "range int, width int, names binary, batch long, " + ", ".join(f"{c} binary" for c in PACKED)
FOUND = "batch long, " + ", ".join(f"{c} binary" for c in PACKED)


def _by_byte(places: np.ndarray) -> np.ndarray:
    """Steps from place to place, with all their lowest bytes first, then the second
    ones, and so on: most of the high bytes are zero and compress to nothing."""
    return np.ascontiguousarray(np.diff(places.astype("<i4"), prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T)


def _from_bytes(places: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(4, -1).T).view("<i4").ravel()
    return np.cumsum(steps, dtype=np.int32)


def _packed(places: np.ndarray, docs: np.ndarray) -> dict[str, bytes]:
    """Places of sorted ``docs``."""
    of, counts = np.unique(docs, return_counts=True)
    return {name: _by_byte(part).tobytes() for name, part in zip(PACKED, (places, of, np.cumsum(counts)))}


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The places, and the document of each."""
    counts = np.diff(_from_bytes(row["counts"]), prepend=0)
    return _from_bytes(row["places"]), np.repeat(_from_bytes(row["docs"]), counts)


def _pack(width: int, ranges: int, start_of: Callable, length: int, opened: Callable[[bytes], bytes]):
    """Name the starts of each document and deal the names to ranges.

    A name that repeats within a batch is sent once, and its places are sent as
    known repeats without names; so no passage, however common, crowds a range.
    """

    kinds = [("range", pa.int32()), ("width", pa.int32()), ("names", pa.binary()), ("batch", pa.int64())]
    schema = pa.schema(kinds + [(c, pa.binary()) for c in PACKED])

    def deal(named: list[tuple], ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        name, place = (np.concatenate([x[k] for x in named]) for k in (0, 1))
        doc = np.repeat([x[2] for x in named], [len(x[0]) for x in named])
        _, first, which, count = np.unique(name, return_index=True, return_inverse=True, return_counts=True)
        rows = []
        batch = int.from_bytes(hashlib.blake2b(name.tobytes() + ids.tobytes(), digest_size=8).digest(), "little", signed=True)

        def add(range_: int, names: np.ndarray, at: np.ndarray) -> None:
            row = {"range": range_, "width": width, "names": names.astype(f"<u{width}").tobytes(), "batch": batch}
            rows.append(row | _packed(place[at], doc[at]))

        of = np.unique(doc)
        whose = {"docs": _by_byte(of).tobytes(), "ids": ids[of].tobytes(), "hashes": hashes[of].tobytes()}
        rows.append({"range": batch % ranges, "width": width, "names": b"", "batch": batch} | whose)
        known = np.flatnonzero(count[which] > 1)
        if len(known):
            add(batch % ranges, name[:0], known)
        first.sort()
        target = ((name[first] >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(target[order])) + 1):
            add(int(target[part[0]]), name[first[part]], first[part])
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            named, held = [], 0
            for i in range(len(batch)):
                text = np.frombuffer(opened(batch.column(2)[i].as_py()), np.uint8)
                starts = start_of(text, batch, i)
                if len(starts):
                    named.append((names_at(text, starts, length), starts.astype(np.int32), i))
                    held += len(starts)
                if held > NAMES_PER_BATCH:
                    yield deal(named, ids, hashes)
                    named, held = [], 0
                    _give_back()
            if named:
                yield deal(named, ids, hashes)
            named = []
            _give_back()

    return pack


def _match(table: pa.Table) -> pa.Table:
    """Sort the names of a range; return the places whose name has an equal neighbour."""
    _give_back()  # what the group before has left
    rows = table.to_pylist()
    names = np.concatenate([np.frombuffer(r["names"], f"<u{r['width']}") for r in rows])
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    repeated = np.zeros(len(names), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    found, at = [], 0
    for r in rows:
        if r["ids"]:
            found.append({c: r[c] for c in ("batch", *PACKED)})
            continue
        places, docs = _unpacked(r)
        mask = np.ones(len(places), dtype=bool)  # without names: repeats known before
        if r["names"]:
            mask = repeated[at : at + len(places)]
            at += len(places)
        if mask.any():
            found.append({"batch": r["batch"]} | _packed(places[mask], docs[mask]))
    return pa.Table.from_pylist(found, schema=pa.schema([("batch", pa.int64())] + [(c, pa.binary()) for c in PACKED]))


def _gather(table: pa.Table) -> pa.Table:
    """Put the places of each document of a batch together again."""
    _give_back()
    rows = table.to_pylist()
    named = [r for r in rows if r["ids"]]
    docs, first = np.unique(np.concatenate([_from_bytes(r["docs"]) for r in named]), return_index=True)
    ids, hashes = (np.concatenate([np.frombuffer(r[c], "<i8") for r in named])[first] for c in ("ids", "hashes"))
    found = [_unpacked(r) for r in rows if not r["ids"]] or [(docs[:0], docs[:0])]
    places, of = map(np.concatenate, zip(*found))
    order = np.lexsort((places, of))
    which, start = np.unique(of[order], return_index=True)
    parts = np.split(places[order], start[1:]) if len(which) else []
    at = np.searchsorted(docs, which)
    return pa.table({"id": ids[at], "hash": hashes[at], "places": pa.array([_by_byte(x).tobytes() for x in parts], pa.binary())})


for _f in (_match, _gather):
    _f.__annotations__ = {"table": pa.Table, "return": pa.Table}


def _places(
    texts: DataFrame, width: int, n_names: float, start_of: Callable, length: int, opened: Callable[[bytes], bytes] = bytes
) -> DataFrame:
    """``id``, ``hash`` and ``places`` (as steps), all starts of the document whose name repeats."""
    ranges = max(1, int(n_names / NAMES_PER_RANGE) + 1)
    packed = texts.mapInArrow(_pack(width, ranges, start_of, length, opened), NAMED)
    found = packed.groupBy("range").applyInArrow(_match, FOUND).groupBy("batch")
    gathered = found.applyInArrow(_gather, "id long, hash long, places binary")
    return gathered.dropDuplicates(["id", "hash"])  # rows that repeat have the same places


def _squeezed(text: str) -> Column:
    """Texts compressed for shuffles, behind their length in four bytes."""

    def squeeze(v: pa.Array) -> pa.Array:
        texts = (x.as_py() for x in v)
        return pa.array([len(t).to_bytes(4, "little") + pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())

    return F.arrow_udf(squeeze, "binary")(text)


def _opened(squeezed: bytes) -> bytes:
    return pa.decompress(squeezed[4:], int.from_bytes(squeezed[:4], "little"), "zstd", asbytes=True)


def _sketch(text: str, length: int) -> Column:
    """The smallest name of any ``length`` bytes of a text; near copies tend to share it."""

    def smallest(v: pa.Array) -> pa.Array:
        texts = (np.frombuffer(_opened(x.as_py()), np.uint8) for x in v)
        return pa.array([int(names_at(t, np.arange(len(t) - length + 1), length).min() >> np.uint64(1)) for t in texts], pa.int64())

    return F.arrow_udf(smallest, "long")(text)


def repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Which bytes of each text are covered by a string of ``length`` bytes that also
    starts elsewhere: ``doc_id``, ``hash`` (of the text), ``n_bytes``, ``sha256`` (of the
    text) and the spans ``starts`` and ``ends``, one row for every input row. Also
    returns the compressed texts (``id``, ``hash``, ``text``) among which are all that lose a part.

    Null texts count as empty. Texts that are equal repeat as a whole, and one of
    them stands for all when others are compared with it. Rows may repeat or lack
    an id.
    """
    if not PERIOD < length <= PASSAGE_BYTES:
        raise ValueError(f"length must be over {PERIOD} and at most {PASSAGE_BYTES}")
    ship_package(documents.sparkSession)
    block = length - PERIOD + 1
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    source = documents.select(id_.alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    facts = stage(
        documents.select("doc_id", id_.alias("id"), F.xxhash64(text).alias("hash"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256")),
        "texts",
    )
    n_bytes = facts.agg(F.sum("n_bytes")).first()[0] or 0
    copies = facts.groupBy("sha256").agg(F.count("*").alias("n_copies"), F.min(F.struct("id", "hash")).alias("first"))

    long_enough = source.filter(F.octet_length("text") >= length)
    sampled = _places(long_enough, 4, n_bytes * len(COVER) / PERIOD, lambda t, batch, i: sampled_starts(len(t), block), block)
    alone = copies.select("first.id", "first.hash")
    near = stage(
        long_enough.select("id", "hash", F.octet_length("text").alias("size"), _squeezed("text").alias("text"))
        .join(sampled.join(alone, ["id", "hash"]), ["id", "hash"])
        .select("id", "hash", "text", "places", "size", _sketch("text", block).alias("sketch")),
        "passages",
    )

    def near_starts(t: np.ndarray, batch: pa.RecordBatch, i: int) -> np.ndarray:
        return starts_near(_from_bytes(batch.column(3)[i].as_py()).astype(np.int64), len(t), length)

    n_near = near.agg(F.sum("size")).first()[0] or 0
    # near copies side by side have most of their names in common, which are then sent once
    beside = near.repartitionByRange("sketch", "id").sortWithinPartitions("sketch", "id")
    starts = _places(beside.drop("sketch", "size"), 8, n_near, near_starts, length, _opened)

    def spans(v: pa.Array) -> pa.Array:
        rows = []
        for x in v:
            at = _from_bytes(x.as_py())
            new = np.concatenate(([True], np.diff(at) > length))  # spans that touch are one
            rows.append({"starts": at[new].tolist(), "ends": (at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] + length).tolist()})
        return pa.array(rows, pa.struct([("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))]))

    found = starts.select("id", "hash", F.arrow_udf(spans, "struct<starts: array<int>, ends: array<int>>")("places").alias("found"))
    whole = (F.col("n_copies") > 1) & (F.col("n_bytes") >= length)
    none = F.array().cast("array<int>")
    passages = (
        facts.join(copies.select("sha256", "n_copies"), "sha256").join(found, ["id", "hash"], "left")
        .select(
            "doc_id", "id", "hash", "n_bytes", "sha256",
            F.when(whole, F.array(F.lit(0))).otherwise(F.coalesce("found.starts", none)).alias("starts"),
            F.when(whole, F.array(F.col("n_bytes").cast("int"))).otherwise(F.coalesce("found.ends", none)).alias("ends"),
        )
    )
    return stage(passages, "repeats"), near.select("id", "hash", "text")


def _cut(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def _kept(passages: DataFrame, texts: DataFrame, cut: Column, name: str) -> DataFrame:
    """``id``, ``hash`` and what ``cut`` makes of the texts that lose a part, not all."""
    part = passages.filter((F.size("starts") > 0) & (F.element_at("ends", 1) - F.element_at("starts", 1) < F.col("n_bytes")))
    return (
        texts.join(part.select("id", "hash", "starts", "ends").dropDuplicates(["id", "hash"]), ["id", "hash"])
        .select("id", "hash", cut.alias(name))
        .dropDuplicates(["id", "hash"])
    )


def document_repeats(spark: SparkSession, table_root: str) -> DataFrame:
    """How many bytes of every document are in repeated passages, and a digest of the rest."""

    def digest(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(map(_opened, text.to_pylist()), starts.to_pylist(), ends.to_pylist())
        return pa.array([hashlib.sha256(_cut(*r)).hexdigest() for r in rows], pa.string())

    documents = read_corpus(spark, table_root, "documents").select("doc_id", "text")
    passages, texts = repeated_passages(documents)
    kept = _kept(passages, texts, F.arrow_udf(digest, "string")("text", "starts", "ends"), "kept")
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return passages.join(kept, ["id", "hash"], "left").select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.when(F.size("starts") == 0, F.col("sha256")).otherwise(F.coalesce("kept", F.sha2(F.lit(b""), 256))).alias("kept_sha256"),
    )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages, other columns unchanged.

    A character that a passage's edge cuts in two is dropped; null texts stay null.
    """

    def cut(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(map(_opened, text.to_pylist()), starts.to_pylist(), ends.to_pylist())
        return pa.array([_cut(*r).decode(errors="ignore") for r in rows], pa.string())

    passages, texts = repeated_passages(documents)
    kept = _kept(passages, texts, F.arrow_udf(cut, "string")("text", "starts", "ends"), "_kept")
    touched = passages.filter(F.size("starts") > 0).select("id", "hash").distinct().join(kept, ["id", "hash"], "left")
    touched = touched.select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), F.coalesce("_kept", F.lit("")).alias("_kept"))
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))) == F.col("_id")) & (
        F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit(b""))) == F.col("_hash")
    )
    return (
        documents.join(touched, same, "left")
        .withColumn("text", F.coalesce("_kept", "text"))
        .select(*documents.columns)
    )
