"""Operators on documents against plain versions of what they compute."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from barforge.llm import components, decontamination, mixing, quality, repeats, sharding, simhash
from barforge.llm.fm_index import FMIndex, suffix_order


def texts_of(documents):
    return [(r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


# quality


def test_quality_learns_and_ignores_labels_of_held_out_rows(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat."]) for _ in range(60))
    bad = lambda: "!! ".join(rng.choice(["BUY", "NOW", "$$$"]) for _ in range(60))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels.filter(~quality.held_out()))
    scored = documents.filter(quality.held_out()).select("doc_id", quality.quality_score(model).alias("score")).collect()
    assert len(scored) > 50 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored)


def test_quality_of_odd_and_no_rows(odd_documents, spark):
    labels = spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, quality int")
    for chosen in (labels, labels.limit(0)):
        model = quality.fit_quality(odd_documents, chosen)
        scores = [r[0] for r in odd_documents.select(quality.quality_score(model)).collect()]
        assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(odd_documents.limit(0), labels).columns == odd_documents.columns


# near-duplicates


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not found:
        return 0
    hashes = [xxhash.xxh64(" ".join(found[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(found) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(odd_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    rows = [(i, plain_fingerprint(t)) for i, t in texts_of(odd_documents)]
    assert Counter((r.doc_id, r.fp % 2**64) for r in found) == Counter(rows)
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            group[i] = min(group[j] for j, (_, b) in enumerate(rows) if (a ^ b).bit_count() <= 2)
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = {fp: smallest[g] for (_, fp), g in zip(rows, group)}
    assert all(r.component_id == want[r.fp % 2**64] for r in found)


def test_links_cover_every_close_pair(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {centre}
    for _ in range(300):  # a chain of near copies
        v = rng.choice(sorted(values))
        values.add(v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values |= {rng.getrandbits(64) for _ in range(200)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    root = {r.node: r.component for r in components.connected_components(links).collect()}
    of = {v: root.get(v, v) for v in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) % 2**64).bit_count() <= 2:
                assert of[a] == of[b]
    assert len(set(of.values())) == 201


def test_components_of_a_long_path_and_of_no_links(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.connected_components(links).collect()} == {0}
    assert components.connected_components(links.limit(0)).count() == 0


def test_one_row_of_each_group_stays(odd_documents):
    kept = simhash.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = odd_documents.collect()
    prints = [plain_fingerprint(r.text or "") for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    first = {}
    for g, r in zip(group, rows):
        key = (r.doc_id is None, r.doc_id or 0)
        first[g] = min(first.get(g, key), key)
    found = Counter((r.doc_id is None, r.doc_id or 0) for r in kept.collect())
    assert found == Counter(first.values())
    assert found[(False, 0)] == 1 and (False, 1) not in found  # 1 is a copy of 0


def test_rows_of_one_id_with_different_texts_are_told_apart(spark):
    rows = [(7, "one text of its own"), (7, "one text of its own"), (7, "and quite another here"), (None, "no id"), (None, "no id")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(set(rows))


# decontamination


def test_suffix_order_and_search():
    rng = np.random.default_rng(2)
    for n, symbols in ((1, 3), (50, 2), (400, 3), (300, 40)):
        text = rng.integers(1, symbols, n) if symbols > 1 else np.ones(n, int)
        assert suffix_order(np.append(text, 0)).tolist() == sorted(range(n + 1), key=lambda i: np.append(text, 0)[i:].tolist())
        index = FMIndex(text, symbols)
        for length in (1, 2, 5):
            for at in range(0, max(1, n - length), 7):
                pattern = text[at : at + length]
                low, high = index.search(pattern[None, :])
                where = sorted(index.locate(np.arange(low[0], high[0])).tolist())
                assert where == [i for i in range(n - len(pattern) + 1) if (text[i : i + len(pattern)] == pattern).all()]


def plain_leaks(text, items, window=10):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    found, hit, ids = find(text), set(), set()
    for item, t in items:
        w = find(t)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrase = w[i : i + window]
            for at in range(len(found) - len(phrase) + 1):
                if found[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    ids.add(item)
    return len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("per_pass", [10**6, 15])
def test_leaks_match_a_plain_search(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "PHRASES_PER_PASS", per_pass)
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["Ab", "b-c", "é", "d1", "e", "f,"]) for _ in range(n))
    items = [(str(i), text(rng.choice([3, 12, 14, 20]))) for i in range(8)] + [("9", ""), ("10", None), ("1", "zz")]
    texts = [text(rng.randint(0, 60)) + " " + (items[i % 8][1] if i % 3 == 0 else "") for i in range(30)] + [None, "", "--"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in decontamination.find_leaks(documents, benchmark).collect():
        assert (r.leaks.n_words, r.leaks.n_hit, r.leaks["items"]) == plain_leaks(texts[r.doc_id], items)


def test_leaks_are_cut_and_the_rest_stays(odd_documents, spark):
    benchmark = spark.createDataFrame([(1, "No ID at all")], "item_id int, text string")
    cleaned = decontamination.remove_leaks(odd_documents, benchmark)
    assert cleaned.columns == odd_documents.columns
    before, after = Counter(texts_of(odd_documents)), Counter(texts_of(cleaned))
    assert list((before - after).elements()) == [(None, "no id at all")]
    assert cleaned.schema == odd_documents.schema
    assert {r.leaks for r in cleaned.collect()} == {"keep", None}  # a column of the documents, not the findings
    assert decontamination.remove_leaks(odd_documents, benchmark.limit(0)).count() == odd_documents.count()


def test_cut_words_keeps_other_text():
    assert decontamination.cut_words("é one, TWO-three; four.".encode(), [1], [3]).decode() == "é -three; four."


# mixing


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([1, 5, 40, 200]), rng.choice(["a", "b", "b", "b", "c", "ä", None])) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(documents).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.times in (0, 1, 2)
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.times
        target[r.source] = r.target
    assert len(found) == len(rows)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) < 200 for s in sizes)
    weights = dict(zip(["a", "b", "c", "ä", None], [5, 2, 1, 5, 2]))
    free = {round(target[s] / weights[s], 6) for s in sizes if target[s] < 2 * sizes[s] - 1e-6}
    assert len(free) == 1  # sources below their limit share by weight
    again = {(r.doc_id, r.times) for r in mixing.mix(documents.repartition(5)).collect()}
    assert again == {(r.doc_id, r.times) for r in found}


def test_copies_are_unbiased(spark):
    import pandas as pd

    rows = pd.DataFrame({"doc_id": range(40), "row": 0, "source": "s", "size": [3, 9] * 20, "part": 0, "copies": 0.3, "chance": 0.3})
    total = sum(mixing.settle(rows.assign(part=k))["chance"].to_numpy() for k in range(400)) / 400
    assert abs(total - 0.3).max() < 0.12
    settled = mixing.settle(rows)
    assert (settled["chance"] * settled["size"]).sum() == pytest.approx(0.3 * rows["size"].sum())
    assert ((settled["chance"] > 0) & (settled["chance"] < 1)).sum() <= 1


@pytest.mark.parametrize("id_", [None, 5])
def test_every_row_counts_where_ids_do_not_tell(spark, id_):
    rows = [(id_, "w " * (1 + i % 90), "a" if i % 3 else "b", i) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int")
    taken = mixing.take_mix(documents).collect()
    target = {r.source: r.target for r in mixing.mix(documents).select("source", "target").distinct().collect()}
    for source, words_wanted in target.items():
        assert abs(sum(len(r.text) // 2 for r in taken if r.source == source) - words_wanted) < 90
    assert max(Counter(r["_row"] for r in taken).values()) <= 2


def test_mix_of_odd_and_no_rows(odd_documents):
    assert mixing.mix(odd_documents).count() == odd_documents.count()
    assert mixing.take_mix(odd_documents).columns == odd_documents.columns
    assert mixing.take_mix(odd_documents.limit(0)).count() == 0


# sharding


def test_shards_are_gapless_and_grow_into_the_new_one(odd_documents, spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 300)
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    for documents in (many, odd_documents.select("doc_id", "text"), many.limit(0)):
        rows = sharding.assign_shards(documents).collect()
        assert len(rows) == documents.count()
        assert all(r.grown_shard in (r.shard, 16) for r in rows)
        slots = {}
        for r in rows:
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(220 < n < 410 for n in Counter(r.shard for r in sharding.assign_shards(many).collect()).values())
    text = dict(texts_of(odd_documents))
    for r in sharding.assign_shards(odd_documents.filter("doc_id is not null")).collect():
        assert (r["size"], r.text_crc32) == (len(text[r.doc_id].encode()) + 1, zlib.crc32(text[r.doc_id].encode()))


def test_a_changed_weight_moves_rows_only_in_its_region(spark):
    keys = spark.range(6000)
    weights = [1.0] * 16
    heavier = weights[:5] + [3.0] + weights[6:]
    rows = keys.select(sharding.shard_of("id", 16, weights).alias("a"), sharding.shard_of("id", 16, heavier).alias("b")).collect()
    moved = [r for r in rows if r.a != r.b]
    assert moved and all(r.b < 8 for r in moved)  # into or within the region of shards 0 to 7
    assert all(r.b // 4 == 1 for r in moved if r.a < 8)  # within it, only towards the rack that grew
    assert all(r.b == 5 for r in moved if r.a // 4 == 1)  # within that rack, only to the shard itself
    counts = Counter(r.b for r in rows)
    assert all(counts[s] == pytest.approx(6000 * w / 18, rel=0.25) for s, w in enumerate(heavier))


def test_shards_without_weight_get_nothing(spark):
    weights = [0.0] * 4 + [1.0, 0.0, 2.0, 0.0] + [0.0] * 7 + [1.0]
    found = Counter(r[0] for r in spark.range(4000).select(sharding.shard_of("id", 16, weights)).collect())
    assert set(found) == {4, 6, 15} and found[6] == pytest.approx(2000, rel=0.1)


# repeated passages


def plain_repeats(rows, length):
    starts = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    out = []
    for i, t in rows:
        inside = np.zeros(len(t), dtype=bool)
        for k in range(len(t) - length + 1):
            if starts[t[k : k + length]] > 1:
                inside[k : k + length] = True
        out.append((i, t, inside))
    return out


@pytest.mark.parametrize("per_range", [10**6, 700])
def test_repeats_match_a_plain_count(spark, monkeypatch, per_range):
    monkeypatch.setattr(repeats, "NAMES_PER_RANGE", per_range)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (330, 350, 600)]
    texts = [text(rng.randint(0, 400)) + rng.choice(shared)[rng.randint(0, 30) :] + text(rng.randint(0, 300)) for _ in range(30)]
    texts += [texts[0], texts[0], "a" * 900, shared[2] + shared[2], None, "", text(399)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[5])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.repeated_passages(documents)[0].collect()
    want = Counter()
    for i, t, inside in plain_repeats([(i, (t or "").encode()) for i, t in rows], 400):
        edge = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(int), [0]))))
        want[(i, len(t), tuple(edge[::2].tolist()), tuple(edge[1::2].tolist()))] += 1
    assert Counter((r.doc_id, r.n_bytes, tuple(r.starts), tuple(r.ends)) for r in found) == want
    kept = Counter(texts_of(repeats.remove_repeats(documents)))
    assert kept == Counter(
        (i, np.frombuffer(t, np.uint8)[~inside].tobytes().decode(errors="ignore"))
        for i, t, inside in plain_repeats([(i, (t or "").encode()) for i, t in rows], 400)
    )


def test_ranges_of_names_do_not_multiply_ids():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 256, 3_000, dtype=np.uint8).tobytes() for _ in range(10)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(10)), "hash": list(range(10)), "text": texts})
    pack = repeats._pack(4, 500, lambda t, *_: repeats.sampled_starts(len(t), 268), 268, bytes)
    rows = [r for out in pack([batch]) for r in out.to_pylist()]
    assert len({r["range"] for r in rows}) > 400
    assert sum(len(r["ids"] or b"") for r in rows) == 8 * len(texts)


def test_repeats_of_odd_and_no_rows(odd_documents):
    cleaned = repeats.remove_repeats(odd_documents)
    assert cleaned.columns == odd_documents.columns and cleaned.count() == odd_documents.count()
    assert repeats.repeated_passages(odd_documents.limit(0))[0].count() == 0


def test_cover_has_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_names_do_not_depend_on_the_segment(monkeypatch):
    text = np.frombuffer(hashlib.sha512(b"x").digest() * 60, np.uint8)
    starts = np.arange(0, len(text) - 50)
    whole = repeats.names_at(text, starts, 50)
    monkeypatch.setattr(repeats, "_SEGMENT", 700)
    assert (repeats.names_at(text, starts, 50) == whole).all()
