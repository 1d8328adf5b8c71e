"""Benchmark decontamination: find and cut passages of test items in documents.

Every batch of documents is a shard with an FM-index of its own. The items'
phrases are searched in it all at once, their occurrences located, and
overlapping ones merged into the spans to remove. Words that are in no phrase end
a stretch of text; stretches too short for any phrase are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.corpus import free_name, read_corpus, stage
from barforge.llm.fm_index import FMIndex

WINDOW_WORDS = 10
#: Phrases searched in one pass over the documents, about; they are held in every task.
PHRASES_PER_PASS = 500_000

#: Digits, letters in lower case and all bytes of non-ASCII characters make words.
_WORD_BYTES = bytes(
    c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)

FOUND = "struct<n_words: long, starts: array<int>, ends: array<int>, n_hit: long, items: array<string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def phrases(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item`` (the id as text) and ``phrase`` (words joined by spaces): every run
    of ``window`` words of an item, or the whole item if it has fewer."""

    def cut(v: pa.Array) -> pa.Array:
        rows = []
        for x in v:
            words = words_of(x.as_py() or b"")
            rows.append([b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))] if words else [])
        return pa.array(rows, pa.list_(pa.binary()))

    runs = F.arrow_udf(cut, "array<binary>")(F.col("text").cast("binary"))
    return benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.explode(runs).alias("phrase")).distinct()


class PhraseSet:
    """Distinct phrases as rows of word numbers, and the items each belongs to."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        self.words: dict[bytes, int] = {}
        self.items: list[list[str]] = []
        coded: dict[bytes, int] = {}
        lists = []
        for item, phrase in sorted(rows):
            phrase = bytes(phrase)
            if phrase not in coded:
                coded[phrase] = len(lists)
                lists.append([self.words.setdefault(w, len(self.words) + 1) for w in phrase.split()])
                self.items.append([])
            self.items[coded[phrase]].append(item)
        self.length = np.array([len(x) for x in lists], dtype=np.int64)
        self.shortest = int(self.length.min()) if lists else 0
        self.codes = np.zeros((len(lists), int(self.length.max()) if lists else 0), dtype=np.int64)
        for row, x in zip(self.codes, lists):
            row[len(row) - len(x) :] = x


def search_shard(texts: list[bytes], wanted: PhraseSet) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Word counts of the texts, and (text, first word, phrase) of each occurrence."""
    counts, kept, origin = [], [], []
    number, at = wanted.words.get, 0
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        codes = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        edge = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0]))))
        for a, b in edge.reshape(-1, 2).tolist():
            if wanted.shortest and b - a >= wanted.shortest:
                kept += [codes[a:b], [0]]
                origin.append(np.arange(at + a, at + b + 1))
        at += len(words) + 1  # a place between two texts
    if not kept:
        return counts, []
    text, origin = np.concatenate(kept), np.concatenate(origin)
    index = FMIndex(text, len(wanted.words))
    low, high = index.search(wanted.codes)
    found = np.repeat(np.arange(len(low)), high - low)
    if not len(found):
        return counts, []
    first = np.concatenate([np.arange(a, b) for a, b in zip(low, high) if b > a])
    where = origin[index.locate(first)]
    begins = np.concatenate(([0], np.cumsum(np.array(counts) + 1)))
    of = np.searchsorted(begins, where, side="right") - 1
    return counts, list(zip(of.tolist(), (where - begins[of]).tolist(), found.tolist()))


def _finder(wanted) -> Column:
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        phrase_set = PhraseSet(wanted.value)
        for batch in batches:
            counts, hits = search_shard([x.as_py() or b"" for x in batch], phrase_set)
            spans: dict[int, list] = {}
            items: dict[int, set] = {}
            for text, first, phrase in sorted(hits):
                end = first + int(phrase_set.length[phrase])
                merged = spans.setdefault(text, [])
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([first, end])
                items.setdefault(text, set()).update(phrase_set.items[phrase])
            yield pa.array(
                [
                    {
                        "n_words": n,
                        "starts": [a for a, _ in spans.get(i, [])],
                        "ends": [b for _, b in spans.get(i, [])],
                        "n_hit": sum(b - a for a, b in spans.get(i, [])),
                        "items": sorted(items.get(i, [])),
                    }
                    for i, n in enumerate(counts)
                ],
                pa.struct(
                    [("n_words", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]
                ),
            )

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, FOUND)


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, name: str = "leaks") -> DataFrame:
    """Add a column ``name`` to the documents: their word count, the merged spans of words
    (``starts``, ``ends``) that occur in benchmark phrases, and the items' ids.

    A null text has no words. Null item ids count as an empty id. A column of
    that name is replaced. Phrases beyond ``PHRASES_PER_PASS`` are searched in
    further passes, with the documents written in between.
    """
    rows = stage(phrases(benchmark, window), "phrases")
    passes = max(1, -(-rows.count() // PHRASES_PER_PASS))
    text = F.col("text").cast("binary")
    for i in range(passes):
        part = rows.filter(F.pmod(F.xxhash64("item", "phrase"), F.lit(passes)) == i)
        found = _finder(documents.sparkSession.sparkContext.broadcast([tuple(x) for x in part.collect()]))
        if i == 0:
            documents = documents.withColumn(name, found(text))
        else:
            more = free_name(documents, "_more")
            documents = stage(documents, "leaks").withColumn(more, found(text))
            documents = documents.withColumn(name, _merge(F.col(name), F.col(more))).drop(more)
    return documents


def _merge(a: Column, b: Column) -> Column:
    """Both findings of a document as one; spans that touch are joined."""
    spans = F.array_sort(F.concat(*[F.arrays_zip(x["starts"].alias("s"), x["ends"].alias("e")) for x in (a, b)]))
    empty = F.array().cast("array<struct<s: int, e: int>>")
    joined = F.aggregate(
        F.transform(spans, lambda x: F.struct(x["s"].alias("s"), x["e"].alias("e"))),
        empty,
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["e"] >= x["s"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["s"].alias("s"), F.greatest(F.element_at(done, -1)["e"], x["e"]).alias("e"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    hit = F.aggregate(joined, F.lit(0).cast("long"), lambda n, x: n + x["e"] - x["s"])
    return F.struct(
        a["n_words"].alias("n_words"), joined["s"].alias("starts"), joined["e"].alias("ends"),
        hit.alias("n_hit"), F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
    )


def cut_words(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """The text without the given spans of words."""
    if not starts:
        return text
    inside = np.frombuffer(text.translate(_WORD_BYTES), np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.concatenate(([0], inside, [0])))).reshape(-1, 2)
    keep, at = [], 0
    for a, b in zip(starts, ends):
        keep.append(text[at : edge[a, 0]])
        at = int(edge[b - 1, 1])
    return b"".join([*keep, text[at:]])


def document_leaks(spark: SparkSession, table_root: str) -> DataFrame:
    """How many words of every document occur in benchmark items, and in which."""
    found = find_leaks(*(read_corpus(spark, table_root, x) for x in ("documents", "benchmark")))
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.items"), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with all benchmark passages cut out of their texts; ``n_chars``
    follows the text where it is cut, other columns are unchanged. Null texts stay
    null; each row is cut by itself, so rows may repeat or lack an id."""

    def cut(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array([None if t is None else cut_words(t, a or [], b or []).decode() for t, a, b in rows], pa.string())

    leaks = free_name(documents, "_leaks")
    found = find_leaks(documents, benchmark, name=leaks)
    short = F.arrow_udf(cut, "string")(F.col("text").cast("binary"), f"{leaks}.starts", f"{leaks}.ends")
    changed = found.withColumn("text", short)
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col(f"{leaks}.n_hit") > 0, length).otherwise(F.col("n_chars")))
    return changed.select(*documents.columns)
