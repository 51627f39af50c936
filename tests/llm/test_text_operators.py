"""Each text operator against a plain version of its job, on small odd tables.

All texts here are made up by the tests. They hold nulls, empty and long texts,
repeated rows and keys, and columns whose names clash with results.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from importlib import resources

import numpy as np
import pytest
from tokenizers import Tokenizer

from latelake.llm import (archives, contamination, encoding, languages, licenses, near_duplicates, quality, sampling, shards, signatures, token_counts,
                          vectors)
from latelake.llm.vocabulary import Vocabulary, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, score double, node string, shard string"


def documents(spark, texts):
    rows = [(i, t, None, 0.5, "n", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a key is missing here", None, None, None, None), rows[1], rows[1]], SCHEMA)


def sentences(seed, count, words=40, size=300):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abcdeéñ") for _ in range(pick.randint(1, 7))) for _ in range(size)]
    return [" ".join(pick.choice(vocabulary) for _ in range(pick.randint(1, words))) for _ in range(count)]


ODD = [None, "", "   \n\t ", "One", "Ünïcode 日本語 текст", "<|endoftext|> a <|startoftext|>", "x" * 5000, "!?" * 3000, "don't I'LL we've 12³ ٣",
       "line\r\n\r\nline  \x85 end ", "ΟΔΟΣ Σ", *sentences(1, 25)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def rows_of(df, *columns):
    return sorted((tuple(str(r[c]) for c in columns) for r in df.collect()))


def test_token_counts_match_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    docs, library = documents(spark, ODD), Tokenizer.from_file(path)
    want = []
    for r in docs.collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        want.append((str(r.doc_id), str(len((r.text or "").encode())), str(n), str(n > 512)))
    assert rows_of(token_counts.count_tokens(docs, path), "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(want)


def test_encoding_and_decoding_match_the_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    docs, library = documents(spark, ODD), Tokenizer.from_file(path)
    want, texts = [], []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        want.append((str(r.doc_id), str(len(ids)), *digests))
        texts.append((str(r.doc_id), decoded))
    assert rows_of(encoding.encoding_digests(docs, path), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want)
    assert rows_of(encoding.decode_ids(encoding.encode_texts(docs, path), path), "doc_id", "text") == sorted(texts)


def test_decoded_digests_come_from_the_ids():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = encoding.WordEncoder(Vocabulary(file.read()))
    encoder.names[int(encoder.encode("one")[0].split()[0])] = "another"
    decoded = encoding.digests(encoder, ["one"])[2].to_pylist()
    assert decoded == [hashlib.sha256(b"another").hexdigest()]


def brute_groups(rows, length, percent):
    sets = []
    for r in rows:
        w = re.findall("[^\x20\x09-\x0D]+", lowered(r.text))
        sets.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {}
    for r, g in zip(rows, group):
        if r.doc_id is not None:
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    return sorted((str(r.doc_id), str(len(s)), str(least.get(g) if s else r.doc_id)) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("percent", [50, 51, 67, 80, 90, 100])
def test_similar_sets_share_a_signature(percent):
    pick = np.random.default_rng(percent)
    for share in (0.0, 0.5, 0.9, 1.0):
        universe = np.unique(pick.integers(1, 1 << 63, 60, dtype=np.uint64))
        frequent = universe[pick.random(len(universe)) < share]
        for size in [*range(1, 21), 40]:
            for _ in range(30):
                large = np.sort(pick.choice(universe, size, replace=False))
                small = np.sort(pick.choice(large, -(-size * percent // 100), replace=False))
                a, b = (signatures.signatures(s, np.isin(s, frequent), percent) for s in (large, small))
                assert len(large) == len(small) or np.isin(a, b).any()


@pytest.mark.parametrize("length, percent, block", [(3, 90, 128), (5, 80, 4), (1, 50, 4)])
def test_similar_groups_match_all_pairs(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", block)  # A small one makes most families large.
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    pick, texts = random.Random(5), list(ODD)
    for base in sentences(6, 6, 120):  # families of copies with a few changed words
        for _ in range(pick.choice((3, 40))):
            w = base.split()
            for _ in range(pick.randint(0, 4)):
                w[pick.randrange(len(w))] = pick.choice("xyz")
            texts.append(" ".join(w))
    short = "and one last text that links its variants"
    texts += [short, *(f"{short} end{i}" for i in range(100))]  # only the short text links the longer ones
    docs = documents(spark, texts)
    found = near_duplicates.similar_groups(docs, length, percent)
    want = brute_groups(docs.collect(), length, percent)
    assert rows_of(found, "doc_id", "n_shingles", "component_id") == want
    kept = near_duplicates.one_of_each_group(docs, length, percent)
    assert kept.columns == docs.columns
    empty = {d for d, n, _ in want if n == "0"}
    assert kept.count() == len({g for _, n, g in want if n != "0"}) + len(empty)


def longest_match(text, items, length=10):
    """The longest stretch of an item's words in a text that holds a window, where it begins, and the item."""
    best = (0, 0, ""), (0, None, None)
    for i, item in enumerate(items):
        w = plain_words(item)
        for k in range(len(text)):
            for j in range(len(w)):
                n = 0
                while k + n < len(text) and j + n < len(w) and text[k + n] == w[j + n]:
                    n += 1
                if n >= min(length, len(w)):
                    best = min(best, ((-n, k, str(i)), (n, k, i)))
    return best[1]


def test_adjoining_items_are_separate_matches(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 12), ("b", 15)))
    benchmark = spark.createDataFrame([("x", first), ("y", second), (None, second)], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"so {first} {second} end"), (2, "b3 " + second[3:]), (3, None)], "doc_id long, text string")
    assert rows_of(contamination.contamination_report(docs, benchmark), "doc_id", "n_hit", "longest_match", "longest_start", "longest_item") == [
        ("1", "27", "15", "13", "y"), ("2", "14", "14", "1", "y"), ("3", "0", "0", "None", "None")]


def test_benchmark_wording_matches_brute_force(spark):
    items = [*sentences(2, 12, 30), "One", "", None, "a key is missing here", *sentences(3, 1, 200)]
    pick, texts = random.Random(9), list(ODD)
    for _ in range(30):
        w = plain_words(pick.choice([i for i in items if i]))
        cut = pick.randrange(len(w))
        texts.append(pick.choice(sentences(4, 20)) + " " + " ".join(w[cut : cut + 14]).upper() + ", " + pick.choice(sentences(4, 20)))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([*enumerate(items), (3, items[3])], "item_id long, text string")
    windows = defaultdict(set)
    for i, item in enumerate(items):
        w = plain_words(item)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    want = []
    for r in docs.collect():
        w, hit, found = plain_words(r.text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        want.append((str(r.doc_id), str(len(w)), str(len(hit)), str(len(found)), digest, *map(str, longest_match(w, items)), str(bool(hit))))
    columns = "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "longest_match", "longest_start", "longest_item", "contaminated"
    assert rows_of(contamination.contamination_report(docs, benchmark), *columns) == sorted(want)
    assert contamination.without_benchmark(docs, benchmark).count() == sum(w[-1] == "False" for w in want)


def test_a_benchmark_in_several_passes_gives_the_same(spark, monkeypatch):
    docs = documents(spark, [*ODD, *sentences(2, 12, 30)])
    benchmark = spark.createDataFrame([*enumerate(sentences(2, 12, 30))], "item_id long, text string")
    columns = "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "longest_match", "longest_start", "longest_item"
    whole = rows_of(contamination.contamination_report(docs, benchmark), *columns)
    monkeypatch.setattr(contamination, "PASS_BYTES", 300)
    assert rows_of(contamination.contamination_report(docs, benchmark), *columns) == whole


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, [*ODD, *sentences(8, 400), *["the same text " * 9] * 300])
    rows = shards.shards_of_equal_bytes(docs, 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == {0, 1, 2, 3}
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)


@pytest.mark.parametrize("shares", [[1, 3, 7, 20, 60, 90], [90] * 3, [250, 40, 5], [2] * 40, []])
def test_copies_share_a_shard(spark, shares):
    """Groups of copies of ``shares`` percent of a shard each: whole, unless heavier than a shard."""
    texts, shard = sentences(9, 1500), 50_000
    texts += [t for i, share in enumerate(shares) for t in [f"copy {i} " + "x" * 91] * (share * shard // 10_000)]
    texts += [f"{i} " * 30 for i in range((4 * shard - sum(len(t) + 1 for t in texts)) // 130)]
    rows = shards.shards_of_equal_bytes(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 4).collect()
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[texts[r.doc_id]].add(r.shard)
    full = sum(sizes.values()) / 4
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = Counter(texts)
    assert all(len(p) == 1 for t, p in places.items() if copies[t] * (len(t) + 1) <= full)
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * full


def test_groups_are_laid_before_the_rest():
    assert shards.spans([30, 5, 5], 0, 4) == [(10, 0), (10, 1), (10, 2), (5, 3), (5, 3)]
    assert shards.spans([9, 4], 7, 2) == [(9, 0), (4, 1), (1, 0), (6, 1)]
    assert shards.spans([], 0, 3) == []


def test_license_templates(spark):
    texts = ["Released under the MIT License.", "released under the terms of the mit license", "Released under some MIT License",
             "GNU General Public License, version 3 or any later version. General Public License", None, "", "mit mit license apache"]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect() if r.doc_id is not None}
    assert [found[i].labels for i in range(7)] == ["mit,mit-notice", "mit,mit-notice", "mit", "gpl,gpl-3.0", "", "", "mit"]
    assert [(found[3].n_base, found[3].first_word, found[3].last_word), (found[6].first_word, found[6].n_words)] == [(2, 1, 10), (1, 4)]
    assert found[4].first_word is None and found[4].score == 0 and found[0].score == pytest.approx(1.0)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public
License as published by the Free Software Foundation, either version %s of the License, or (at your option) any later version."""


@pytest.mark.parametrize("name, word", [("apache-2.0", "perpetual"), ("mpl-2.0", "Contributor"), ("gpl-2.0", "WARRANTY"), ("gpl-3.0", "Affero"), ("lgpl-2.1", "Library")])
def test_whole_terms_of_long_licenses(spark, name, word):
    terms = (resources.files("latelake.llm") / "license_texts" / f"{name}.txt").read_text()
    unnumbered = re.sub(r"(?m)^\s*\d+(\.\d+)*\.\s", " ", terms)
    curly = re.sub('"([^"]*)"', "“\\1”", terms).replace("'", "’")
    texts = [f"Some title\n{terms}\nSome end", " ".join(unnumbered.upper().split()), curly, terms.replace(word, "other", 1), terms.rpartition(" ")[0]]
    found = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(documents(spark, texts)).collect() if r.doc_id is not None}
    assert [f"{name}-text" in found[i] for i in range(5)] == [True, True, True, False, False]
    assert "agpl-3.0" not in found[0]  # The terms of one license may name another.


def test_real_license_wording(spark):
    want = [
        (MIT, "mit-text"), (MIT.replace('"Software"', "“Software”").replace('"AS IS"', "“AS IS”"), "mit-text"),
        (MIT.replace("shall be included in all", "need not be included in any"), ""), (MIT[:300], ""),
        (BSD, "bsd-3-clause"), (BSD[: BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE") :], "bsd-2-clause"), (ISC, "isc"),
        (GNU % ("", 3), "gpl,gpl-3.0"), (GNU % ("", 2), "gpl,gpl-2.0"), (GNU % ("Lesser ", 2.1), "gpl,lgpl-2.1"), (GNU % ("Affero ", 3), "agpl-3.0,gpl"),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "gpl,lgpl-2.0"),
        ('Licensed under the Apache License, Version 2.0 (the "License");', "apache,apache-2.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc-4.0"),
        ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa-4.0"), ("# SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl-2.1"),
    ]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(documents(spark, [t for t, _ in want])).collect()}
    assert [found[i] for i in range(len(want))] == [labels for _, labels in want]


def test_nearest_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(3)
    made = [(i, [float(x) for x in v]) for i, v in enumerate(random_.normal(size=(300, 6)))]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (None, [1.0] * 6), (404, made[7][1]), (405, [0.0] * 6)]
    table = spark.createDataFrame([*made, *odd], "vec_id long, embedding array<double>")
    ids = np.array([i for i, _ in made] + [404, 405])
    grid = np.floor(256 * np.array([v for _, v in made] + [made[7][1], [0.0] * 6]))
    want = []
    for at in np.flatnonzero(ids % 5 == 0):
        scores = grid @ grid[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:5]
        want += [(str(ids[at]), str(k + 1), str(ids[j]), str(int(scores[j]))) for k, j in enumerate(best)]
    assert rows_of(vectors.nearest_vectors(table, table.where("vec_id % 5 = 0")), "query_id", "rank", "vec_id", "score") == sorted(want)


def test_empty_vectors_score_zero(spark):
    table = spark.createDataFrame([(0, []), (1, [-1.0]), (2, [1.0, 2.0]), (5, [])], "vec_id long, embedding array<double>")
    found = vectors.nearest_vectors(table, table.where("vec_id % 5 = 0"), k=2)
    assert rows_of(found, "query_id", "rank", "vec_id", "score") == [
        ("0", "1", "1", "0"), ("0", "2", "2", "0"), ("5", "1", "0", "0"), ("5", "2", "1", "0")]
    nothing = table.where("vec_id % 5 = 0")
    assert rows_of(vectors.nearest_vectors(nothing, nothing), "query_id", "vec_id", "score") == [("0", "5", "0"), ("5", "0", "0")]


def test_archives_round_trip_and_reject_damage(spark, scratch):
    pages = [(1, "http://a/1", "<p>ä</p>"), (2, "http://a/2\n", "<p>ä</p>"), (3, None, None), (4, "u", ""), (5, "u", "\r\n\r\n" * 900), (None, "u", "no key")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(table, f"{scratch}/archives")
    found = {r.page_id: r for r in archives.read_archives(spark, f"{scratch}/archives").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), None: ("response", None)}
    assert bytes(found[5].payload).decode() == pages[4][2] and found[2].payload_bytes == len("<p>ä</p>".encode())
    whole = archives.record(1, "u", b"body", None, "2024-01-01T00:00:00Z")
    assert archives.parsed(whole).payload == b"body"
    for damaged in (whole[:-5], whole.replace(b"body", b"bodi"), whole.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            archives.parsed(damaged)


def test_languages_of_unseen_texts(spark):
    made = {"xx": sentences(11, 80), "yy": [t.translate(str.maketrans("abcdeéñ", "hijklöü")) for t in sentences(12, 80)]}
    rows = [(i, t, lang) for lang, texts in made.items() for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, (900, None, "xx"), (901, "text", None)], "doc_id long, text string, lang string")
    model = languages.learn_languages(table.where("doc_id % 2 = 0"))
    tested = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(rows)] + [(-1, None), (-2, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r for r in languages.predict_languages(tested, model).collect()}
    right = [found[i].lang_pred == lang for i, (n, _, lang) in enumerate(rows) if n % 2]
    assert sum(right) >= 0.95 * len(right) and found[-1].lang_pred == found[-2].lang_pred == "und"
    assert languages.in_known_language(tested, model).count() == len(rows)


def test_every_drawn_text_shapes_a_language(spark):
    openings = [f"{a}{b}{a}{a}{b}" for a in "abcdefghij" for b in "klmno"]
    table = spark.createDataFrame([(f"{o} {'long text ' * 800}", "xx") for o in openings], "text string, lang string")
    model = languages.learn_languages(table)
    assert all(o.encode() in model.texts[0] for o in openings) and len(model.texts[0]) <= languages.SYMBOLS_PER_LANGUAGE


def test_quality_of_unseen_texts(spark):
    good = sentences(21, 120)
    junk = [" ".join([t.split()[0]] * 12) if i % 2 else t.upper().replace(" ", "!! ") + "!!" for i, t in enumerate(sentences(22, 120))]
    rows = [(i, t, int(i < 120)) for i, t in enumerate([*good, *junk])]
    texts = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2 or i % 3] + [(500, 1), (501, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score_quality(texts, quality.learn_quality(texts, labels)).collect()}
    unseen = [found[i].predicted == q for i, _, q in rows if i % 6 == 0]
    assert sum(unseen) >= 0.9 * len(unseen) and all(0 <= r.score <= 1 for r in found.values())


def test_copies_do_not_thin_out_a_sample(spark):
    texts = spark.range(40_000).selectExpr("id AS doc_id", "id % 2 AS label", "IF(id < 39000, 'one page', concat('text ', id)) AS text")
    drawn = sampling.sampled_texts(texts, "label", 20).collect()
    assert Counter(r.label for r in drawn) == {0: 20, 1: 20} and len({(r.label, r.text) for r in drawn}) == 40
    labels = texts.select("doc_id", "label")
    assert Counter(r.label for r in sampling.sampled_texts(texts.drop("label"), "label", 20, labels=labels).collect()) == {0: 20, 1: 20}


def test_empty_tables(spark, scratch):
    docs = documents(spark, ["a", "b"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [near_duplicates.similar_groups(docs), shards.shards_of_equal_bytes(docs), licenses.scan_licenses(docs),
               contamination.contamination_report(docs, benchmark), languages.predict_languages(docs, languages.learn_languages(docs)),
               quality.score_quality(docs, quality.learn_quality(docs, labels)),
               archives.archived_pages(spark.createDataFrame([], "page_id long, url string, html string"))]
    vectors_ = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert [r.count() for r in [*results, vectors.nearest_vectors(vectors_, vectors_)]] == [0] * 8
