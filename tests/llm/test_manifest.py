"""The dataset manifest against a version that sorts all leaves in one list."""

import hashlib

from barforge.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def reduce_fully(nodes):
    """The root of a list of nodes and, for each, its siblings level by level."""
    paths, of = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, of):
            run = i // 16 * 16
            path.append((nodes[run:i], nodes[i + 1 : run + 16]))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        of = [i // 16 for i in of]
    return nodes[0], paths


def expected(rows):
    """(id, leaf, subroot, root, proof, folded root) of rows (id, source, lang, n_chars, text, received)."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(*row[:5]), row))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {}
    for source in order:
        trees[source].sort(key=lambda x: x[:3])
        tops[source] = reduce_fully([x[2] for x in trees[source]])
    root, above = reduce_fully([tops[s][0] for s in order])
    out = []
    for source, upper in zip(order, above):
        subroot, paths = tops[source]
        for (*_, leaf, row), path in zip(trees[source], paths):
            folded = leaf_of(*row[:4], row[5])
            for before, after in path + upper:
                folded = sha(*before, folded, *after)
            out.append((row[0], leaf, subroot, root, sha(*[x for b, a in path + upper for x in b + a]), folded, folded == root))
    return out


def check(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string, received string"
    frame = spark.createDataFrame(rows, schema)
    for clash in ("leaf", "tree", "pos", "n", "key", "rows"):
        frame = frame.withColumn(clash, frame["lang"])
    found = [tuple(r) for r in manifest.prove(frame, "received").collect()]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)


def test_sources_of_many_sizes(spark):
    sizes = [1, 2, 16, 17, 33, 256, 257, 300]
    ids = [(k, i) for k in sizes for i in range(k)]
    check(spark, [(j * 7 - 50, f"s{k}", None, i, f"Text {i}", f"Text {i}" if i % 3 else f"text {i}") for j, (k, i) in enumerate(ids)])


def test_one_row(spark):
    check(spark, [(3, "s", None, 1, "A", "A")])


def test_nulls_repeats_far_ids_and_many_sources(spark):
    """Texts are made up for the test."""
    rows = [(i, f"s{i % 37}" if i % 5 else None, "en", None, None if i % 11 == 0 else "é" * (i % 9), "x") for i in range(700)]
    rows += [(2**62, "s1", "", 1, "far", "far"), (-(2**62), "s1", "", 1, "far", "far"), (5, "", None, 0, "", "")]
    rows += [(None, "s1", None, None, None, None)] * 3 + [(6, "s6", "en", None, "again", "again")] * 20 + [(None, None, None, 1, "no id", "changed")]
    check(spark, rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert manifest.prove(empty).count() == 0


def test_unchanged_rows_verify(spark, odd_documents):
    proven = manifest.prove(odd_documents.withColumn("lang", odd_documents["extra"]))
    assert proven.count() == odd_documents.count()
    assert proven.filter("verified").count() == odd_documents.count()
