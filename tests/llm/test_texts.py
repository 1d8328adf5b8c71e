"""Page text, chat formatting, pseudonyms and nearest neighbours."""

import time
import hashlib
import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.llm import chat, neighbours, page_text, pseudonyms
from barforge.llm.page_samples import labelled_pages
from barforge.llm.page_tree import parse_page
from barforge.llm.templates import TemplateError, compile_template, fold_block, parse


# pages


@pytest.fixture(scope="module")
def page_model():
    return page_text.fit_pages(labelled_pages(800))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><div class="cookie-notice"><p>We use cookies, a lot of them.</p></div>
<header><h1>The Site</h1><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav></header>
<div class="wrapper"><article><h1>Fish &amp; chips</h1><p><b>First   line<br>goes on<p>Second.</p>
<div class="ad"><p>Buy this now.</p></div><ul><li>one<li>two</ul>
<!-- <p>not text</p> --><p>Last one.</p></article>
<section class="comments"><p>A reader says that this was a very good article, and long.</p></section></div>
<aside class="sidebar"><p>Related things.</p></aside><form><label>Search</label><input></form><footer>&copy; us</footer></body></html>"""


def test_page_text_is_the_article(page_model):
    text = page_text.extract_pages([PAGE], page_model)[0]
    assert text.split("\n") == ["Fish & chips", "First line goes on", "Second.", "one", "two", "Last one."]


@pytest.mark.parametrize("head", ["<head><title>T</title>", "<head><meta charset=x><style>p{}</style>\n", "<title>T</title>", "<head><title>T</title></head><body>"])
def test_heads_left_open_end_where_the_page_starts(head):
    for start in ("<p>", "", "<b>"):
        _, texts = parse_page(f"{head}{start}Area <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.")
        assert "".join(t for _, t in texts).strip() == "Area a=2 holds."


def test_page_text_on_unseen_layouts(page_model):
    pages = labelled_pages(150, seed=11)
    right = 0
    for page, found in zip(pages, page_text.extract_pages(pages, page_model)):
        blocks, texts = parse_page(page, "data-main")
        others = parse_page(page, "data-other")[0]
        labels = page_text._labels(blocks, others).tolist()
        right += page_text.join_text(texts, labels) == found
    assert right >= 0.95 * len(pages)


@pytest.mark.parametrize("around", ["", "<nav><a href='#'>Home</a> <a href='#'>News</a></nav>"])
@pytest.mark.parametrize("paragraphs", [1, 5])
def test_articles_that_stand_in_the_body_itself(page_model, around, paragraphs):
    lines = [f"This is paragraph {i} of a plain page, which has no element of its own for the article." for i in range(paragraphs)]
    page = f"<html><head><title>Plain</title></head><body>{around}{''.join(f'<p>{x}</p>' for x in lines)}</body></html>"
    assert page_text.extract_pages([page], page_model) == ["\n".join(lines)]


@pytest.mark.parametrize("piece", ["<a", '<a title="x ', "<!", "<a b='", "<script>", "<", "<a/>"])
def test_a_megabyte_of_open_markup_is_read_at_once(piece):
    begun = time.monotonic()
    parse_page(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begun < 20


def test_no_block_is_kept_without_its_parent(page_model):
    rng = np.random.default_rng(1)
    blocks, _ = parse_page(PAGE)
    for _ in range(50):
        margin = rng.normal(size=len(blocks)) * 3
        kept = page_text.choose(blocks, margin)
        assert all(kept[b.parent] for b, k in zip(blocks[1:], kept[1:]) if k)


def test_odd_pages(page_model, spark):
    pages = [None, "", "plain text", "<p", "<div><p>a</div></b></p>", "<script>never closed", "<p>" * 3000, "&#0;&bogus;<td>x", PAGE]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string")
    found = rows.select("page_id", page_text.main_text(page_model).alias("t")).collect()
    assert len(found) == len(pages) and all(r.t is not None for r in found)
    assert found[0].t == found[1].t == ""
    assert rows.limit(0).select(page_text.main_text(page_model)).count() == 0


# chats


def test_template_language():
    source = (
        "{% for m in ms %}{% if m.role == 'user' and not m.off %}<{{ m.text + '!' }}>{% elif 'a' == 'b' %}never"
        "{% else %}{% generation %}{{ m.text }}{% endgeneration %}{% endif %}{% endfor %}{{ 'x' + 'y' }}z{{ none }}"
    )
    pieces = list(compile_template(source)({"ms": [{"role": "user", "text": "hi"}, {"role": "bot", "text": "yo"}]}))
    assert "".join(p[0] for p in pieces) == "<hi!>yoxyz"
    assert [p[0] for p in pieces if p[2]] == ["yo"]
    assert fold_block(parse("{{ 'x' + 'y' }}z{% if 1 == 2 %}a{% else %}b{% endif %}")) == [("text", "xyzb")]


@pytest.mark.parametrize(
    "source", ["{% if a %}", "{{ a b }}", "{{ a() }}", "{{ (a }}", "{% for x of y %}{% endfor %}", "{% run %}", "{{ a. }}", "{{ }}", "{{ a['b'] }}"]
)
def test_bad_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_templates_cannot_reach_python_objects():
    assert "".join(p[0] for p in compile_template("{{ x.__class__ }}")({"x": "text"})) == ""


def test_escaping_is_reversible():
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice([*chat.CONTROL, "\\", "<", "|", "[", "INST]", "a", "\n"]) for _ in range(rng.randint(0, 8)))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(c in escaped for c in chat.CONTROL)


@pytest.mark.parametrize("part_chars", [1_000_000, 40])
def test_conversations_are_read_back(spark, part_chars):
    # made-up turns, some of control strings only
    rng = random.Random(3)
    rows = []
    for conv in [*range(12), None]:
        for turn in range(rng.randint(1, 9)):
            text = rng.choice([None, "", "é\n", "<|im_end|><|im_start|>user<|im_sep|>", "</s>[INST] ok [/INST]", "plain \\ text"])
            rows.append((conv, None if turn == 8 else turn, rng.choice(["user", "assistant", "system", None]), text))
    rows.append(rows[0])
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("part", F.lit("x"))
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_conversations(frame, part_chars=part_chars)).collect()}
    empty_first = lambda x: (x is not None, x or "")
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0, empty_first(r[2]), empty_first(r[3])))
        said = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        got = found[conv]
        assert (got.n_turns, got.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (got.loss_chars, got.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert chat.format_conversations(frame.limit(0)).count() == 0


# pseudonyms


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # all values are made up or reserved for documentation
    texts = [
        "Mail ana.12@example.com, card 4111 1111 1111 1111.",
        "4111111111111111### and ana.12@example.com",
        "not a card: 4111111111111112, nor 999.1.1.1 or 2001-02-30",
        "from 192.0.2.17 on 2001-02-28, call +1 (201) 555-0123",
        'token = "0123456789abcdef0123" 078-05-1120',
        None,
        "",
        "version 2.0 of 3",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("_x", F.lit(1))
    rows = {r.id: r for r in pseudonyms.pseudonymise(frame, "key").collect()}
    assert [rows[i].n_replaced for i in range(8)] == [2, 2, 0, 3, 2, 0, 0, 0]
    assert [rows[i].text for i in (2, 5, 6, 7)] == [texts[i] for i in (2, 5, 6, 7)]
    for i in (0, 1, 3, 4):
        shape = lambda t: re.sub("[a-z]", "a", re.sub(r"\d", "9", t))
        if i != 3:
            assert len(rows[i].text) == len(texts[i])
        if i < 2:
            assert shape(rows[i].text) == shape(texts[i])
    card = re.search(r"card ([\d ]{19})", rows[0].text)[1]
    assert luhn(card) and card.replace(" ", "") == rows[1].text[:16]
    assert re.search(r"\S+@", rows[0].text)[0] in rows[1].text
    assert all(int(x) < 256 for x in re.search(r"from (\S+)", rows[3].text)[1].split("."))
    other = {r.id: r.text for r in pseudonyms.pseudonymise(frame, "other key").collect()}
    assert other[0] != rows[0].text


def test_cards_beside_other_numbers(spark):
    # card numbers for testing; the numbers beside them are made up
    card = "4111 1111 1111 1111"
    texts = [
        card,
        f"{card} 12/27",
        f"{card} 123",
        f"12 {card}",
        f"5678 {card} 192.0.2.17",
        f"{card} 5500 0000 0000 0004 12",
        f"{card} 078-05-1120",
        "4111111111111111 123",
        "12 4111111111111111",
        "4111 1111 1111 1112 12/27",
        "6200 0000 0000 0000 000",
        "1 " * 50_000,
        "7" * 20_000,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = [r for r in sorted(pseudonyms.pseudonymise(frame, "key").collect())]
    new = rows[0].text
    assert [r.n_replaced for r in rows] == [1, 1, 1, 1, 2, 2, 2, 1, 1, 0, 1, 0, 0]
    assert new != card and luhn(new)
    assert [r.text for r in rows[1:4]] == [f"{new} 12/27", f"{new} 123", f"12 {new}"]
    assert rows[4].text.startswith(f"5678 {new} ") and "192.0.2.17" not in rows[4].text
    assert rows[5].text.startswith(f"{new} ") and rows[5].text.endswith(" 12") and "0004" not in rows[5].text
    assert rows[6].text.startswith(f"{new} ") and "078-05-1120" not in rows[6].text
    assert [r.text for r in rows[7:9]] == [f"{new.replace(' ', '')} 123", f"12 {new.replace(' ', '')}"]
    assert [rows[i].text for i in (9, 11, 12)] == [texts[i] for i in (9, 11, 12)]
    assert luhn(rows[10].text)


def test_long_texts_without_gaps_are_searched_at_once(spark):
    """Made-up texts that look like the beginning of a value all along."""
    pieces = ["a1", "x@a.a.a.", "a.", "1", "1 ", "12-", "x@", "+1 "]
    frame = spark.createDataFrame([(i, p * (1_000_000 // len(p))) for i, p in enumerate(pieces)], "id int, text string").repartition(8)
    begun = time.monotonic()
    assert pseudonyms.pseudonymise(frame, "key").filter("length(text) > 900000").count() == len(pieces)
    assert time.monotonic() - begun < 90


def test_plain_phone_numbers_and_written_dates(spark):
    # made-up numbers and dates
    texts = [
        "201-555-0123", "201.555.0123", "201 555 0123", "1-201-555-0123", "28/02/2001", "02/28/2001", "28.02.2001", "2/28/2001", "2001-02-28",
        "30/02/2001", "13/13/2001", "101-555-0123", "1.201.555.01234", "4111 1111 1111 1111 201-555-0123",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = sorted(pseudonyms.pseudonymise(frame, "key").collect())
    assert [r.n_replaced for r in rows] == [1] * 9 + [0] * 4 + [2]
    new = [r.text for r in rows]
    assert all(re.sub(r"\d", "9", new[i]) == re.sub(r"\d", "9", texts[i]) for i in (*range(7), 8, 13))
    assert new[0] == new[1].replace(".", "-") == new[2].replace(" ", "-") == new[13][20:]
    day = datetime.strptime(new[8], "%Y-%m-%d")
    assert datetime.strptime(new[4], "%d/%m/%Y") == datetime.strptime(new[6], "%d.%m.%Y") == day
    assert datetime.strptime(new[5], "%m/%d/%Y") == datetime.strptime(new[7], "%m/%d/%Y")


def test_dates_of_both_orders_never_collide(spark):
    days = spark.range(0, 73_049, 37).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    texts = days.select(F.explode(F.array(F.date_format("d", "dd/MM/yyyy"), F.date_format("d", "MM/dd/yyyy"))).alias("text")).distinct()
    new = pseudonyms.pseudonymise(texts, "key")
    assert new.select("text").distinct().count() == texts.count()


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(17 * 30).select(F.array(F.floor(F.col("id") / 30), F.col("id") % 30).alias("v"))
    moved = pairs.select(pseudonyms.permute(F.col("v"), F.array(F.lit(17).cast("long"), F.lit(30).cast("long")), "k").alias("v"))
    assert moved.distinct().count() == 17 * 30


# nearest neighbours


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * 0.4
    x[100:160] = x[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (None, x[0].tolist()), (5004, [1.0]), rows[7]]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("part", F.lit(0))
    found = neighbours.search(frame, frame.filter("vec_id % 50 = 0"), k=5).collect()
    near = x / np.linalg.norm(x, axis=1, keepdims=True)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(near[r.query_id] @ near[r.vec_id]), abs=1e-12)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(near @ near[q], 12)
        score[q] = -2
        hits += len(set(np.lexsort((np.arange(3000), -score))[:5].tolist()) & set(got[q]))
    assert len(got) == 60 and hits >= 0.9 * 300
    assert got[100] == [101, 102, 103, 104, 105] and got[150][:3] == [100, 101, 102]


def test_queries_in_a_crowd_of_copies_find_enough(spark):
    rng = np.random.default_rng(8)
    crowd = np.ones(16) + 0.001 * rng.standard_normal((900, 16))
    x = np.concatenate([crowd, rng.standard_normal((100, 16))])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    found = neighbours.search(frame, frame.filter("vec_id % 10 = 0 or vec_id >= 900"), k=5)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {5}
    assert found.select("query_id").distinct().count() == 90 + 100


def test_neighbours_of_few_and_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, vector array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in neighbours.search(frame, frame.filter("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert neighbours.search(frame.limit(0), frame).count() == 0
