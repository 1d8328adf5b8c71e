"""Chat formatting: conversations as training text, with the part to train on.

A template writes each conversation; control strings inside messages are escaped,
so the output can be read back turn by turn without loss. Output is in rows of
bounded length: a conversation of any length is written and read as a stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.templates import compile_template

TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text }}{% endgeneration %}{% else %}{{ m.text }}{% endif %}"
    "<|im_end|>{% endfor %}"
)
#: Strings that chat formats give a meaning to; in messages they are escaped.
CONTROL = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def escape(text: str) -> str:
    """Double every backslash, and put one behind the first character of a control string."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(k).to_pylist() for k in range(3)))


FORMATTED = "conv_id long, part long, text string, trained array<struct<start: int, end: int>>"


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, part_chars: int = 1_000_000) -> DataFrame:
    """Write every conversation by ``template``: ``conv_id``, ``part`` (from 0),
    ``text`` and ``trained``, the spans of it under the loss mask.

    Turns come in the order of ``turn``, those without one last; ties are ordered
    by role and text, and repeated rows stay. Null roles and texts are empty. A new
    part begins with the first turn after ``part_chars`` characters, so only very
    long conversations have several. A null ``conv_id`` is a conversation too.
    """
    ordered = (
        conversations.select("conv_id", "role", "text", "turn")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
        .select("conv_id", "role", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        rows: list[tuple] = []
        size = 0
        for conv_id, turns in groupby(_turns(batches), key=lambda x: x[0]):
            part, text, length, spans = 0, [], 0, []
            full = False

            def messages():
                nonlocal full
                for _, role, content in turns:
                    full = length >= part_chars
                    yield {"role": escape(role or ""), "text": escape(content or "")}

            for piece, own, trained in render({"messages": messages()}):
                if full:
                    rows.append((conv_id, part, "".join(text), spans))
                    part, text, length, spans, full = part + 1, [], 0, [], False
                    yield _formatted(rows)
                    rows, size = [], 0
                if trained and piece:
                    spans.append({"start": length, "end": length + len(piece)})
                text.append(piece)
                length += len(piece)
            rows.append((conv_id, part, "".join(text), spans))
            size += length
            if size > part_chars:
                yield _formatted(rows)
                rows, size = [], 0
        yield _formatted(rows)

    return ordered.mapInArrow(write, FORMATTED)


def _formatted(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    kinds = (("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("trained", span))
    return pa.RecordBatch.from_arrays(
        [pa.array([x[k] for x in rows], kind) for k, (_, kind) in enumerate(kinds)], names=[n for n, _ in kinds]
    )


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations (in the default template) back and digest their
    turns and the text under the loss mask, both unescaped."""
    ordered = (
        formatted.select("conv_id", "text", "trained", "part")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", "text", "trained")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv_id, parts in groupby(_turns(batches), key=lambda x: x[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, trained in parts:
                chars += len(text)
                for m in _TURN.finditer(text):
                    n_turns += 1
                    turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                for span in trained:
                    learned = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(learned)
                    loss.update(learned.encode())
            rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        columns = [x.strip().split(" ") for x in DIGESTS.split(",")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in rows], pa.int64() if kind == "long" else pa.string()) for k, (_, kind) in enumerate(columns)],
            names=[n for n, _ in columns],
        )

    return ordered.mapInArrow(read, DIGESTS)
