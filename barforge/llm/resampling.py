"""Importance resampling: draw the documents that look most like a target collection.

A pre-tokeniser splits texts into words. Runs of words are hashed into a fixed
number of buckets, and a bucket gains what the target's share of it exceeds the
corpus's share by, as a logarithm. A document's weight is the mean gain of its runs.
Gumbel noise on the weights turns the highest scores into a weighted draw.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from barforge.llm.corpus import read_corpus, stage
from barforge.llm.numbering import number_rows

BUCKETS = 10_000
MAX_RUN_WORDS = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

#: Digits, a-z and all characters beyond ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_PIECE_BYTES = 1 << 20

MEASURE = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def _pieces(text: bytes) -> Iterator[str]:
    """A text in parts of about a megabyte, cut between words."""
    start = 0
    while start < len(text):
        gap = _BETWEEN_WORDS.search(text, start + _PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end].decode()
        start = end


def run_buckets(text: bytes, splitter, max_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of up to
    ``max_words`` words in it."""
    words = [word.encode() for piece in _pieces(text.lower()) for word, _ in splitter.pre_tokenize_str(piece)]
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends.tolist()
    hashes = [crc32(joined[a:b]) for n in range(max_words) for a, b in zip(starts, ends[n:])]
    return len(words), np.array(hashes, dtype=np.int64) % buckets


def features(text: str = "text", max_words: int = MAX_RUN_WORDS, buckets: int = BUCKETS) -> Column:
    """A text's word count, its number of runs, and how many of them fall into each
    bucket; null counts as empty."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            sizes, rows = [], []
            for x in batch:
                n, found = run_buckets(x.as_py() or b"", splitter, max_words, buckets)
                sizes.append((n, len(found)))
                rows.append(np.unique(found, return_counts=True))
            ends = np.concatenate(([0], np.cumsum([len(b) for b, _ in rows]))).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *[r[k] for r in rows]]).astype(np.int32))
                for k in (0, 1)
            ]
            n_words, n_features = (pa.array([s[k] for s in sizes], pa.int64()) for k in (0, 1))
            yield pa.StructArray.from_arrays([n_words, n_features, *lists], fields=list(MEASURE))

    measure.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    schema = "struct<n_words: long, n_features: long, buckets: array<int>, counts: array<int>>"
    return F.arrow_udf(measure, schema)(F.col(text).cast("binary"))


def histogram(measured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    pairs = measured.select(F.explode(F.arrays_zip("f.buckets", "f.counts")).alias("x"))
    totals = np.zeros(buckets)
    for bucket, count in pairs.groupBy("x.buckets").agg(F.sum("x.counts")).collect():  # one row for each bucket
        totals[bucket] = count
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the
    corpus, each with one more run in every bucket; rounded down."""
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], dtype=np.int64)


def mean_gain(gains: np.ndarray) -> Column:
    """The mean gain of a document's runs (column ``f``), rounded down; 0 without runs."""

    def weigh(buckets: pa.Array, counts: pa.Array, total: pa.Array) -> pa.Array:
        sums = np.concatenate(([0], np.cumsum(gains[buckets.flatten().to_numpy()] * counts.flatten().to_numpy().astype(np.int64))))
        ends = np.concatenate(([0], np.cumsum(buckets.value_lengths().to_numpy()))).astype(np.int64)
        return pa.array((sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(1, total.to_numpy()), pa.int64())

    return F.arrow_udf(weigh, "long")("f.buckets", "f.counts", "f.n_features")


def gumbel_noise(key: Column, seed: int = SEED) -> Column:
    """Thousandths of a standard Gumbel draw that the seed and the key decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    max_words: int = MAX_RUN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, by highest score and then smallest id; the others' rank is null. A null
    text has no words. Rows without an id share one draw of noise and come last among
    equal scores. Repeated rows are ranked one by one. Other columns play no part.
    """
    measured = stage(documents.select("doc_id", features("text", max_words, buckets).alias("f")), "features")
    wanted = stage(target.select(features("text", max_words, buckets).alias("f")), "target-features")
    gains = bucket_gains(histogram(measured, buckets), histogram(wanted, buckets))
    eligible = F.col("f.n_words") >= min_words
    scored = measured.select("doc_id", "f.n_features", mean_gain(gains).alias("weight"), eligible.alias("eligible"))
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    drawn = measured.filter(eligible).count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    rank = F.when(F.col("number") < drawn, F.col("number") + 1)
    return number_rows(scored, *order).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def document_draw(spark: SparkSession, table_root: str) -> DataFrame:
    """Draw a tenth of the documents, weighted by how much they look like the benchmark."""
    return resample(*(read_corpus(spark, table_root, x) for x in ("documents", "benchmark")))
