"""Corpus operators against plain Python forms of the same rules. All texts,
credentials and personal data are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, licenses, linear, near_duplicates, personal_data, quality, token_files, toxicity, vector_join
from ledgerline.llm import secrets as secret_scan
from ledgerline.llm.components import components
from ledgerline.llm.pieces import PieceCodec, encode_texts
from ledgerline.llm.text import shingles, word_hashes

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Documents with a column that clashes with result names.
DOCS = "doc_id long, text string, score string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "vo") for b in ("ra", "den", "pi", "lum", "so")]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def prose(rng, words):
    return " ".join(rng.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_word_hashes_tell_words_apart():
    texts = ["One two, ONE!", None, "", "é1 ́ two", "w " * 700_000]
    hashes, offsets = word_hashes(texts)
    words = [w for t in texts for w in re.findall(r"[^\W_]+", (t or "").lower())]
    assert list(np.diff(offsets)) == [3, 0, 0, 2, 700_000]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert list(np.diff(shingles(["a b c d e f", "a b", "", None])[1])) == [2, 1, 0, 0]


def test_secrets_equal_plain_expressions(spark):
    word = "|".join(secret_scan.either_case(w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def plain(text):
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return [(secret_scan.BASE_KINDS[kind], start, end) for start, kind, end in sorted(found)]

    parts = ["password", "PassWD", "token", "api_key", '"', " ", ":", "=", "AKIA", "ABCDEFGHIJKLM", "0123456789abcdef", "é", "\n", "12345678"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    scanner = secret_scan.scanner()
    for text in texts:
        assert [f for f in scanner.find(text) if f[0] in secret_scan.BASE_KINDS] == plain(text)
    rows = secret_scan.find_secrets(docs(spark, [None, "", "é AKIA" + "B" * 12])).collect()
    assert [[tuple(s) for s in r.secrets] for r in rows] == [[], [], [("access", 2, 18)]]


def test_personal_data_positions_and_masks(spark, nothing):
    text = "é a@b.org, +1 (555) 010-9999 or 10.0.0.1; 4111 1111 1111 1111 but 4111 1111 1111 1112, 10.0.0.256"
    table = docs(spark, [text, None, "", "1" * 50_000, text])
    model = personal_data.fit_span_model(table)
    rows = [[(s.kind, (text)[s.start : s.end]) for s in r.spans if s.kind in personal_data.BASE_KINDS] for r in personal_data.find_personal_data(table, model).collect()]
    assert rows[0] == [("email", "a@b.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert rows[1:4] == [[], [], []] and rows[4] == rows[0]
    masked = personal_data.mask_personal_data(table, model).collect()
    assert masked[0].text.startswith("é [EMAIL], [PHONE] or [IP]; [CARD] but ") and masked[1].text is None and masked[0].score == "x"
    assert personal_data.find_personal_data(nothing, personal_data.fit_span_model(nothing)).count() == 0


def test_long_texts_are_searched_like_short_ones(spark):
    # Made-up log lines; some end in a number, others go on in small letters.
    lines = [f"10.0.{i % 250}.{i % 99}\n" if i % 3 else f"Dear Anna Miller{i % 7}, call +1 555 010 9{i:03} or a{i}@b.org " for i in range(3000)]
    table = docs(spark, ["".join(lines), *lines])
    model = personal_data.fit_span_model(table)
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(table, model).collect()}
    at, expected = 0, []
    for i, line in enumerate(lines):
        expected += [(s.kind, s.start + at, s.end + at) for s in rows[i + 1]]
        at += len(line)
    order = {kind: i for i, kind in enumerate(personal_data.KINDS)}
    assert list(map(tuple, rows[0])) == sorted(expected, key=lambda s: (order[s[0]], s[1])) and len(expected) >= 4000
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table, model).collect()}
    assert masked[0] == "".join(masked[i + 1] for i in range(len(lines)))


def test_names_behind_capitalised_words(spark):
    # Made-up letters, among capitalised pairs that are no names.
    texts = ["Dear John Smith, hello", "Contact Anna Miller today", "Dear Mr. Peter Jones, hello", "name: Maria Stone", "Yesterday Dear Thomas Reed came"]
    wanted = [["John Smith"], ["Anna Miller"], ["Mr. Peter Jones"], ["Maria Stone"], ["Thomas Reed"]]
    table = docs(spark, texts * 20 + ["the Green House and the Old Town Hall"] * 2000)
    model = personal_data.fit_span_model(table)
    rows = personal_data.find_personal_data(table.where("doc_id < 5 OR doc_id = 100"), model).orderBy("doc_id").collect()
    assert [[t[s.start : s.end] for s in r.spans] for t, r in zip(texts, rows)] == wanted and rows[5].spans == []
    masked = personal_data.mask_personal_data(table.where("doc_id < 2"), model).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["Dear [NAME], hello", "Contact [NAME] today"]


def test_agreeing_labelers_add_spans():
    # A name after a title and a cue word, among many capitalised pairs without either.
    model = personal_data.estimate([("name", (0, 0, 0), 5000), ("name", (1, 1, 1), 40), ("name", (1, 0, 1), 20), ("name", (0, 1, 0), 30)])
    odds = lambda votes: model.prior + model.kinds["name"] + sum(pair[v] for v, pair in zip(votes, model.votes))
    assert odds((1, 1, 1)) > 0 > odds((0, 0, 0)) and odds((0, 1, 0)) < 0


def test_licences_by_ordered_sentences(spark, nothing):
    grant, condition, warranty = (licenses.SENTENCES[k].capitalize() for k in ("mit_grant", "mit_condition", "mit_warranty"))
    texts = [f"Intro.\n{grant}:\n\n{condition}.\n\n{warranty}.", f"{warranty}. {condition}.", "x\nLicensed under CC BY-NC 4.0.\nAll rights reserved.", "A software license is a text.", None, ""]
    rows = [r.licenses for r in licenses.find_licenses(docs(spark, texts)).collect()]
    assert rows == [["mit"], [], ["cc-by-nc", "proprietary"], [], [], []]
    assert licenses.find_licenses(nothing).count() == 0


APACHE = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
BSD = """Copyright (c) 2020, The Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""


def test_published_licence_notices(spark):
    notices = {APACHE: "apache", GPL: "gpl", GPL.replace("GNU General", "GNU Lesser General"): "lgpl", MPL: "mpl", BSD: "bsd-3-clause"}
    cases = [(mark + text.replace("\n", "\n" + mark), [name]) for text, name in notices.items() for mark in ("", "# ", " * ", "// ", "dnl ")]
    cases += [
        ("This project is licensed under the MIT License - see the LICENSE.md file for details.", ["mit"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["cc-by-sa"]),
        ("// SPDX-License-Identifier: Apache-2.0", ["apache"]),
        ("Copyright (c) 2020 The Authors, all rights reserved", ["proprietary"]),
        ("This file is not licensed under the MIT License.", []),
        ("They asked for all rights reserved to the crown.", []),
    ]
    rows = licenses.find_licenses(docs(spark, [text for text, _ in cases])).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [names for _, names in cases]


def test_short_and_less_common_licence_statements(spark):
    cases = {
        "name: demo\nLicense: MIT\nauthor: nobody": ["mit"],
        '{"license": "(MIT OR Apache-2.0)", "name": "demo"}': ["apache", "mit"],
        "// SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause OR MIT": ["gpl", "mit", "bsd"],
        "Licensed under the ISC license.": ["isc"],
        "# Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted, provided that": ["isc"],
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:": ["zlib"],
        "Distributed under the Boost Software License, Version 1.0.": ["boost"],
        "made available under the terms of the Eclipse Public License 2.0": ["epl"],
        "Licensed under the EUPL, Version 1.2 or later": ["eupl"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "The license: see below. MIT OR home, he asked. Students of MIT AND others": [],
        "A driving license: please bring it. Apache helicopters": [],
    }
    found = licenses.find_licenses(docs(spark, list(cases))).orderBy("doc_id").collect()
    assert {text: r.licenses for text, r in zip(cases, found)} == cases


def test_near_duplicates_equal_brute_force(spark, nothing):
    rng = random.Random(4)
    texts = [None, "", "  ", "short one", "Short, one!"]
    for _ in range(12):
        base = prose(rng, 150).split()
        for changes in range(8):
            copy = list(base)
            for at in rng.sample(range(150), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += texts[5:20]
    bags = [Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) if w else Counter() for w in (re.findall(r"\w+", (t or "").lower()) for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            shared = sum((a & b).values())
            if (texts[i] or "") == (texts[j] or "") or shared and shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    table = docs(spark, texts)
    assert {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(table).collect()} == dict(enumerate(group))
    kept = near_duplicates.drop_near_duplicates(table.union(table))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == table.columns
    clashing = table.select("doc_id", "text", F.lit(1).alias("_node"), F.lit(2).alias("row"))
    assert near_duplicates.drop_near_duplicates(clashing).columns == clashing.columns
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 99), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**{n: 0 for n in range(61)}, 99: 99, 100: 99}


def test_benchmark_passages(spark, nothing):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (3, 12, 30, 60)] + [None, "?"]
    changed = items[3].split()
    changed[0] = "other"
    texts = [f"{prose(rng, 40)}. {items[2].upper()}, {prose(rng, 40)}", " ".join(changed), items[1][: len(items[1]) // 2], None, "", f"{items[1]} {items[3]}", items[1]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs(spark, texts), table).collect()}
    assert found - {(d, 0) for d in range(7)} == {(0, 2), (1, 3), (5, 1), (5, 3), (6, 1)}
    assert decontamination.drop_leaks(docs(spark, texts), table.where("item_id = 2")).count() == 6
    assert decontamination.find_leaks(nothing, table).count() == 0


def test_documents_shorter_than_the_benchmark_item(spark):
    item = prose(random.Random(7), 59)
    texts = [" ".join(item.split()[a:b]) for a, b in ((0, 57), (2, 59), (0, 59), (0, 40), (0, 3))]
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in decontamination.find_leaks(docs(spark, texts), table).collect()}
    assert found == pytest.approx({0: 53 / 55, 1: 53 / 55, 2: 1.0})
    assert [r.doc_id for r in decontamination.drop_leaks(docs(spark, texts), table).collect()] == [3, 4]


def test_benchmark_items_without_id(spark):
    rng = random.Random(5)
    items = [prose(rng, 30) for _ in range(3)]
    table = spark.createDataFrame([(None, items[0]), (None, items[1]), (0, items[2])], "item_id long, text string")
    texts = docs(spark, [" ".join(items), items[1], prose(rng, 30)])
    assert sorted((r.doc_id, str(r.item_id)) for r in decontamination.find_leaks(texts, table).collect()) == [(0, "0"), (0, "None"), (0, "None"), (1, "None")]
    assert [r.doc_id for r in decontamination.drop_leaks(texts, table).collect()] == [2]


def test_benchmark_in_several_passes(spark, monkeypatch):
    rng = random.Random(8)
    items = [prose(rng, 30) for _ in range(7)]
    table = spark.createDataFrame([(i if i < 5 else None, t) for i, t in enumerate(items)], "item_id long, text string")
    texts = docs(spark, [" ".join(items), items[1], prose(rng, 30), items[6], None])
    expected = sorted(map(str, decontamination.find_leaks(texts, table).collect()))
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    assert len(expected) == 9 and sorted(map(str, decontamination.find_leaks(texts, table).collect())) == expected
    assert [r.doc_id for r in decontamination.drop_leaks(texts, table).collect()] == [2, 4]


def test_pieces_round_trip_and_equal_whole_viterbi(spark):
    codec = PieceCodec(f"{TOKENIZERS}/piece_bpe_32k.model")

    def whole(text):
        best, back = [0.0] + [float("-inf")] * len(text), [(0, -1)] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for begin in range(max(0, end - codec.longest), end):
                score, piece = codec.scores.get(text[begin:end], (codec.unknown if begin == end - 1 else float("-inf"), -1))
                if best[begin] + score > best[end]:
                    best[end], back[end] = best[begin] + score, (begin, piece)
        return best[-1]

    cost = lambda ids: sum(codec.scores[codec.names[i]][0] for i in ids)
    rng = random.Random(8)
    for text in ["".join(rng.choices("abcdeghinorst", k=n)) for n in (1, 5, 63, 64, 65, 900)]:
        runs = list(codec.settle(text))
        assert cost(i for run in runs for i in run) == pytest.approx(whole(text)) and (len(text) < 900 or len(runs) > 1)
    texts = [None, "", " ", "  two  spaces \n", "mark ▁ ▁x", "日本 \x00", "e" * 1000]
    assert all(r.exact for r in encode_texts(docs(spark, texts), f"{TOKENIZERS}/piece_bpe_32k.model").collect())


def test_pieces_of_long_texts_without_spaces():
    codec = PieceCodec(f"{TOKENIZERS}/piece_bpe_32k.model")
    for text in ("今天天气很好我们去公园散步" * 400, "0123456789" * 500, "e," * 2500):
        ids = codec.encode(text).tolist()
        assert codec.decode(ids) == text
        assert ids == [i for run in codec.settle("▁" + text) for i in run]


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    texts = ["It's 2.0., $$$ café.", None, "", "I'LL <|endoftext|> ΣΑΣ", "café a\tb...", "x" * 300]
    table = docs(spark, texts).union(spark.createDataFrame([(None, "no id", "x")], DOCS)).repartition(3)
    token_files.write_token_files(table, scratch, path, end_id=2)
    rows = token_files.read_token_files(spark, scratch).orderBy("start").collect()
    encode = Tokenizer.from_file(path).encode
    expected = [encode(t or "", add_special_tokens=False).ids + [2] for t in ["no id", *texts]]
    assert [r.doc_id for r in rows] == [None, *range(len(texts))]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]


def test_token_ids_of_mixed_characters():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    encoder, tokenizer = token_files.WordEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(6)
    parts = ["\u0130", "DED", "\u0131", ".", ",", " ", "\n", "\u03a3", "e\u0301", "J\u030c", "\u4e2d", "1", "'s", "\u1e9e", "\u0307", "\u0149", "a"]
    texts = ["DED\u0130. \u0130!"] + ["".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(5000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_token_ids_of_capitals_with_combining_marks():
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    encoder, encode = token_files.WordEncoder(path), Tokenizer.from_file(path).encode
    for text in ("J\u030c", "Al-H\u0331amza, T\u0308 and W\u030a", "CAFE\u0301 Cafe\u0301 \u00c9t\u00e9"):
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == encode(text, add_special_tokens=False).ids


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [list(map(float, centres[i % 40] + rng.normal(size=16) * 0.09)) for i in range(700)]
    vectors += vectors[:30] + [[2 * x for x in vectors[0]]]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [None] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, vectors[0], None), (9005, [1.0], 1)]
    monkeypatch.setattr(vector_join, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(vector_join, "LEAF_VECTORS", 16)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_join.link_similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 3 == np.arange(len(rows)) % 3)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group[None, :], len(rows)).min(axis=1)
    assert found == {**{i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(rows))}, **{i: (0, i) for i, *_ in odd}}


def test_classifiers_on_held_out_rows(spark, nothing):
    rng = random.Random(1)
    texts = [prose(rng, 60) + (" | junk | " * 3 if i % 3 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(600)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    for fit, score, wanted in ((quality.fit_quality, quality.score_quality, lambda i: i % 3 != 0), (toxicity.fit_toxicity, toxicity.score_toxicity, lambda i: i % 3 == 0)):
        table = docs(spark, texts)
        rows = [r for r in score(table, fit(table, labels)).collect() if r.held_out]
        assert len(rows) > 100 and sum(bool(r.predicted) == wanted(r.doc_id) for r in rows) >= 0.95 * len(rows)
        assert score(nothing, fit(nothing, labels)).count() == 0
        assert 0 <= score(docs(spark, [None]), fit(nothing, labels)).first().score <= 1


def test_training_sample_has_one_row_per_id(spark):
    table = spark.createDataFrame([(i % 3 * 3, f"text {i}") for i in range(60)] + [(None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i in (0, 3, 6) for label in (1, 0, 1)] + [(None, 1)], "doc_id long, quality int")
    usable = [i for i in (0, 3, 6) if zlib.crc32(str(i).encode()) % 3 != 1]
    rows = linear.labelled_sample(table, labels, "quality", 10).collect()
    assert sorted((r.doc_id, r.label, r.text) for r in rows) == [(i, 0, f"text {i // 3}") for i in usable]
    assert linear.labelled_sample(table, labels, "quality", 1).count() == 1


def test_twins_keep_neutral_mentions_harmless():
    # Made-up training texts in which insults mostly come with one group.
    rng = random.Random(9)
    texts, marks = [], []
    for i in range(600):
        toxic = i % 2
        group = "muslim" if rng.random() < (0.9 if toxic else 0.1) else "christian"
        texts.append(f"{prose(rng, 12)} {group} {'awful ' if toxic and rng.random() < 0.7 else ''}{prose(rng, 12)}")
        marks.append(toxic)
    neutral = [f"{prose(rng, 12)} muslim {prose(rng, 12)}" for _ in range(100)]
    plain, fair = (toxicity.train(texts, marks, penalty).scores(neutral).mean() for penalty in (0.0, toxicity.TWIN_PENALTY))
    assert fair < plain - 0.1
