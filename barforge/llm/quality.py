"""Quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import boosting
from barforge.llm.boosting import BoostedTrees
from barforge.llm.corpus import read_corpus

#: Labelled documents that a model is fitted on at most, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000

_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:'\"-()",
    b"!?",
    b"|<>{}[]=/\\_",
    b"#$%&*+@^~`",
    bytes(range(128, 256)),
]
_CLASS_OF = np.full(256, len(_CLASSES))
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars)] = _i


def text_statistics(text: bytes) -> list[float]:
    """Statistics of one whole text: length, kinds of characters, word lengths,
    repeated words and lines. They hold for the empty text too."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    kinds = np.bincount(_CLASS_OF, counts, len(_CLASSES) + 1) / size
    share = counts[counts > 0] / size
    words, lines = text.split(), [x for x in text.split(b"\n") if x]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    tally = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        *kinds,
        -float((share * np.log2(share)).sum()),
        lengths.mean(),
        lengths.std(),
        lengths.max(),
        len(tally) / n_words ** 0.8,
        max(tally.values(), default=0) / n_words,
        len(set(lines)) / n_lines,
        n_words / n_lines,
        sum(x.isupper() for x in tally) / max(1, len(tally)),
    ]


def _features(text: pa.Array) -> np.ndarray:
    rows = [text_statistics(x.as_py() or b"") for x in text]
    return np.array(rows, dtype=float).reshape(len(rows), -1)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> BoostedTrees:
    """Fit on the labelled documents, or on the ``max_rows`` with the smallest
    id hash where there are more. Rows without an id or a label are left out.
    The texts are read and measured in tasks; only their statistics are gathered.
    """
    chosen = (
        labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_y"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id", "_y")
        .limit(max_rows)
    )
    measure = F.arrow_udf(lambda text: pa.array(list(_features(text)), pa.list_(pa.float64())), "array<double>")
    rows = (
        documents.select(F.col(id_column).alias("_id"), F.col("text").cast("binary").alias("_text"))
        .join(F.broadcast(chosen), "_id")  # bounded by max_rows
        .select("_id", "_y", measure("_text").alias("x"))
        .toPandas()
        .sort_values(["_id", "_y"], kind="stable")
    )
    width = len(text_statistics(b""))
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), width)
    return boosting.fit(x, rows["_y"].to_numpy(dtype=float))


def quality_score(model: BoostedTrees, text: str = "text") -> Column:
    """The model's probability that a text is good; a null text counts as empty."""
    score = F.arrow_udf(lambda v: pa.array(model.probability(_features(v))), "double")
    return score(F.col(text).cast("binary"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all ids, by hash."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, table_root: str) -> DataFrame:
    """Score every document with a model fitted on the labels that are not held out."""
    documents, labels = (read_corpus(spark, table_root, x) for x in ("documents", "labels"))
    model = fit_quality(documents, labels.filter(~held_out()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), quality_score(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, columns unchanged."""
    model = fit_quality(documents, labels.filter(~held_out()))
    return documents.filter(quality_score(model) >= 0.5)
