"""Ranked search, sharding and repeats against plain forms of the same rules.
All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import packing, periodic, search

# Extra columns have the names of result columns.
DOCS = "doc_id long, text string, score string, rank int, shard int, runs int"


def docs(spark, rows):
    return spark.createDataFrame([(i, text, "x", 7, 7, 7) for i, text in rows], DOCS)


def plain_ranking(rows, queries, size):
    """Every document scored for every query."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(i, Counter(words(text))) for i, text in rows]
    count, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    having = Counter(w for _, c in counted for w in c)
    ranked = []
    for item, text in queries:
        asked = words(text)
        scores = []
        for i, c in counted:
            norm = 75 + 25 * sum(c.values()) * count // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * having[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * norm)) for w in asked if c[w]
            )
            scores += [(-score, i)] if score > 0 else []
        ranked += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:size])]
    return sorted(ranked)


def test_ranking_equals_scoring_every_document(spark):
    rng = random.Random(4)
    common, rare = ["the", "Of", "ação", "a1"], [f"w{i}" for i in range(400)]
    # More documents than a range has, among them odd and equal ones.
    rows = [(i, " ".join(rng.choices(common, k=rng.randrange(9)) + rng.choices(rare, k=rng.randrange(4)))) for i in range(search.RANGE_DOCS + 700)]
    rows += [(5000, None), (5001, ""), (5002, "w1 " * 50_000), (5003, "w1-W1_w1"), (5004, "--")] + [(i, "W2 the!") for i in range(6000, 6040)]
    rng.shuffle(rows)
    queries = [(1, "the w1 W1 of"), (2, "ação, w7 w8 w9 the the"), (3, ""), (4, None), (5, "unknown"), (6, "w2"), (7, " ".join(rare[:60]))]
    asked = spark.createDataFrame([(i, t, 1.0) for i, t in queries] + [(6, "w2", 1.0)], "item_id long, text string, score double")
    found = search.rank_documents(docs(spark, rows).repartition(3), asked, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(rows, queries, 20)


def test_ranking_of_nothing(spark):
    none, one = docs(spark, []), docs(spark, [(1, "a b")])
    ask = lambda rows: spark.createDataFrame(rows, "item_id long, text string")
    assert search.rank_documents(none, ask([(1, "a")])).count() == 0
    assert search.rank_documents(one, ask([])).count() == 0
    repeated = search.rank_documents(docs(spark, [(None, "a b"), (None, "a b"), (3, "a c"), (4, "d"), (5, "d")]), ask([(None, "a")])).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(repeated, key=lambda r: r.rank)] == [(None, 1, None), (None, 2, None), (None, 3, 3)]


def test_blocks_that_cannot_matter_stay_closed():
    # One document has the rare word; the common word's other ranges can't reach it.
    row = lambda data: type("Row", (), data)
    pack = lambda places, shares: search.zlib.compress(np.array(places, "<u2").tobytes() + np.array(shares, "<u4").tobytes())
    blocks = [pack([5], [900]), pack([6], [100]), pack([7], [100])]
    segment = search._Segment(
        row({"docs": np.arange(search.RANGE_DOCS * 2), "terms": [0, 1, 1], "ranges": [0, 0, 1], "best": [900, 100, 100], "ends": np.cumsum([len(b) for b in blocks]), "blocks": b"".join(blocks)})
    )
    results = search._Results(1)
    search._search(segment, {0: 10, 1: 1}, results)
    assert (results.ids.tolist(), results.scores.tolist()) == ([5], [9000]) and 2 not in segment.opened


def test_shards_are_alike_and_keep_groups(spark):
    rng = random.Random(5)
    # A third of all rows are copies of one short text, with one id.
    rows = [(i, "word " * rng.randrange(1, 60) + str(i)) for i in range(4000)] + [(9, "copy")] * 2400
    rows += [(i, "pair " * 40 + str(i % 50)) for i in range(5000, 5150)] + [(None, None), (None, None), (7000, "")]
    found = packing.deal_to_shards(docs(spark, rows).repartition(5), 8).toPandas()
    assert len(found) == len(rows) and set(found.columns) == {"doc_id", "size", "text_crc32", "shard", "slot"}
    by_shard = found.groupby("shard").agg(bytes=("size", "sum"), rows=("size", "count"), slots=("slot", "nunique"), last=("slot", "max"))
    assert len(by_shard) == 8 and (by_shard.slots == by_shard.rows).all() and (by_shard["last"] == by_shard.rows - 1).all()
    assert by_shard.bytes.max() < 1.02 * by_shard.bytes.min() and by_shard.rows.max() < 1.1 * by_shard.rows.min()
    split = found.groupby("text_crc32").shard.nunique()
    assert (split > 1).sum() == 1
    assert found[found.doc_id == 7000][["size", "text_crc32"]].to_numpy().tolist() == [[16, 0]]
    assert packing.deal_to_shards(docs(spark, []), 8).count() == 0


def test_items_go_where_their_measures_are_left():
    # Two long texts and two sets of many short ones: each shard gets one of each.
    placed = packing.pack(np.array([[9.0, 1], [9, 1], [1, 9], [1, 9]]), 2)
    assert placed[0] != placed[1] and placed[2] != placed[3]


def plain_runs(words):
    """Every period tried at every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdef"])
def test_runs_equal_trying_every_period(letters):
    rng = random.Random(len(letters))
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(1, 9)):
            words = []
            while len(words) < rng.randrange(70):
                words += rng.choices(letters, k=rng.randrange(1, 7)) * rng.randrange(1, 7)
            texts.append(words[: rng.randrange(90)])
        found, kept = periodic._collapse([" ".join(words) for words in texts])
        for words, own, text in zip(texts, found, kept):
            plain = plain_runs(words)
            assert [(r["start"], r["length"], r["period"]) for r in own] == [(s, n, p) for s, n, p in sorted(plain, key=lambda r: (r[0], r[2]))]
            dropped = {i for start, length, period in plain for i in range(start + period, start + length)}
            assert text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_texts(spark):
    long = "very long text " * 60_000
    rows = [(1, None), (2, ""), (2, ""), (None, " \t\n"), (3, "a\x0ba a\ta  a\r\na b"), (4, long), (5, "no-break space " * 6), (6, "a A a A a A")]
    found = periodic.collapse_runs(docs(spark, rows)).collect()
    assert [r.runs for r in found] == [7] * 8
    assert [[tuple(run) for run in r.repetition.runs] for r in found] == [[], [], [], [], [(0, 6, 1)], [(0, 180_000, 3)], [(0, 6, 1)], []]
    assert [r.repetition.text for r in found] == ["", "", "", "", "a b", "very long text", "no-break space", "a A a A a A"]
    assert periodic.collapse_runs(docs(spark, [])).count() == 0
