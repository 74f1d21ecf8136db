"""Operators on document texts against plain Python on small tables built here.
All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import without_benchmark, without_repeated_passages
from stayflow.llm import line_labelling
from stayflow.llm import near_duplicates as near_duplicates_module
from stayflow.llm import suffix_dedup
from stayflow.llm.decontamination import contamination
from stayflow.llm.license_scan import NOTICES, scan_licenses
from stayflow.llm.near_duplicates import near_duplicates
from stayflow.llm.quality_classifier import quality_scores
from stayflow.llm.suffix_dedup import Transform, merged_blocks, remove_repeats, repeated_windows

SPACED = r"[^\x20\x09-\x0D]+"
PLAIN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts with copies, near copies, shared passages and odd rows."""
    rnd = random.Random(5)
    pool = ["the", "Of", "house", "straße", "été", "a", "river,", "don't", "1999", "x|y", "Tree.", "日本"]
    pool += ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 9))) for _ in range(200)]
    passage = " ".join(rnd.choice(pool) for _ in range(60))
    out: list[str | None] = [None, "", " \n\t ", "one", "one", "one two", "\n\n", "a" * 500, "ab " * 300]
    for _ in range(60):
        words = [rnd.choice(pool) for _ in range(rnd.randint(5, 250))]
        out.append(" ".join(words))
        if rnd.random() < 0.4:
            for _ in range(rnd.randint(1, 4)):
                near = list(words)
                for _ in range(rnd.randint(0, 4)):
                    near[rnd.randrange(len(near))] = rnd.choice(pool)
                out.append(" ".join(near[rnd.randint(0, 2):]))
        if rnd.random() < 0.3:
            out.append("\n".join([" ".join(words[:20]), passage, " ".join(words[20:30]), passage[:150]]))
    out.append(" ".join(rnd.choice(pool) for _ in range(20_000)))
    ids = rnd.sample(range(10_000), len(out))
    return dict(zip(ids, out, strict=True))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", 1.5) for i, t in texts.items()]
    # columns whose names clash with those the operators work with
    return spark.createDataFrame(rows, "doc_id long, text string, band string, items double").repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 1024), (5, 80, 1024), (3, 85, 2)])
def test_near_duplicates_are_the_groups_of_all_similar_pairs(documents, texts, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    sets = {}
    for i, t in texts.items():
        w = re.findall(SPACED, lower(t))
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    top = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b) and top[i] != top[j]:
                low, high = sorted((top[i], top[j]))
                top = {k: low if v == high else v for k, v in top.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents, size, percent).collect()}
    assert found == {i: (len(sets[i]), top[i], top[i] == i) for i in sets}
    assert len(set(top.values())) < len(top) - 20


def test_pairs_near_a_low_threshold_are_found(spark):
    rows = []
    for i in range(60):
        both, own = [f"b{i}x{k}" for k in range(60)], [[f"{side}{i}x{k}" for k in range(25)] for side in "lr"]
        rows += [(2 * i + side, " ".join(both + own[side])) for side in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}
    for percent in range(5, 101):
        k = near_duplicates_module.band_rows(percent)
        assert (1 - (percent / 100) ** k) ** (near_duplicates_module.REGISTERS // k) <= 5e-5


def test_repeated_rows_are_one_document(documents, spark):
    twice = documents.unionByName(documents.limit(5))
    assert {tuple(r) for r in near_duplicates(twice).collect()} == {tuple(r) for r in near_duplicates(documents).collect()}
    once = {r.doc_id: bytes(r.kept) for r in remove_repeats(documents).collect()}
    again = remove_repeats(twice).collect()
    assert len(again) == twice.count() and all(bytes(r.kept) == once[r.doc_id] for r in again)


@pytest.mark.parametrize("index_bytes", [suffix_dedup.INDEX_BYTES, 300])
def test_repeats_start_earlier(documents, texts, monkeypatch, index_bytes):
    monkeypatch.setattr(suffix_dedup, "INDEX_BYTES", index_bytes)
    seen, length = set(), 100
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in remove_repeats(documents, length).collect()}
    removed = 0
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        out = [False] * len(data)
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                out[k:k + length] = [True] * length
            seen.add(data[k:k + length])
        kept = bytes(b for b, x in zip(data, out, strict=True) if not x)
        runs = sum(x and (k == 0 or not out[k - 1]) for k, x in enumerate(out))
        assert found[i] == (len(data), kept, runs)
        removed += sum(out)
    assert removed > 10_000


def test_a_common_footer_is_not_compared_in_one_index(spark):
    """Other text stands before and after the footer in each document."""
    rnd = random.Random(4)
    footer = " ".join("".join(rnd.choice("abcdefgh") for _ in range(7)) for _ in range(30))
    rows = [(i, f"{rnd.getrandbits(600):x}{footer}{rnd.getrandbits(600):x}") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    largest = suffix_dedup.pieces_to_compare(table, 100).selectExpr("anchor", "octet_length(piece) as n").groupBy(
        "anchor").sum("n").agg({"sum(n)": "max"}).first()[0]
    assert largest <= suffix_dedup.INDEX_BYTES
    kept = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(table).collect()}
    assert kept[0] == rows[0][1] and all(len(kept[i]) <= len(t) - len(footer) for i, t in rows[1:])


def test_merged_transforms_find_all_repeated_windows():
    rnd = random.Random(1)
    for letters in ("ab", "abcdefgh ", "".join(map(chr, range(33, 127)))):
        for _ in range(15):
            parts = ["".join(rnd.choice(letters) for _ in range(rnd.randint(20, 200))).encode() for _ in range(6)]
            pieces = [b"".join(rnd.choice(parts) for _ in range(rnd.randint(2, 4))) + bytes(64) for _ in range(8)]
            places, blocks = repeated_windows(pieces, 64)
            found = defaultdict(list)
            for place, block in zip(places.tolist(), blocks.tolist(), strict=True):
                found[block].append(place)
            wanted, head = defaultdict(list), 0
            for piece in pieces:
                for k in range(len(piece) - 63):
                    wanted[piece[k:k + 64]].append(head + k)
                head += len(piece)
            assert sorted(map(sorted, found.values())) == sorted(v for v in wanted.values() if len(v) > 1)


def test_merging_leaves_out_rows_that_share_nothing():
    def transform(*strings, start):
        letters = np.concatenate([[*s, 0] for s in strings]).astype(np.uint16)
        return Transform(letters, np.arange(start, start + len(letters)))

    shards = [transform([1, 2, 3, 4, 5], [9, 8, 7], start=0), transform([6, 2, 3, 4, 6], [5, 1, 1], start=100)]
    place, block = merged_blocks(shards, 3)
    assert sorted(place.tolist()) == [1, 101] and block[0] == block[1]
    place, block = merged_blocks(shards, 4)
    assert not len(place) and not len(block)


def test_benchmark_windows(spark, documents, texts):
    long_ones = [lower(t) for t in texts.values() if t and len(t.split()) > 40]
    items = [(1, " ".join(long_ones[0].split()[5:17])), (2, long_ones[1].upper()), (10, "one"), (11, "river, DON'T"),
             (12, None), (13, "?!"), (14, "words that no text has"), (2, long_ones[1].upper()), (15, long_ones[1])]
    windows = defaultdict(set)
    for i, t in items:
        w = re.findall(PLAIN, lower(t))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(documents, benchmark).collect()}
    for i, t in texts.items():
        w, hit, own = re.findall(PLAIN, lower(t)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    own |= windows[tuple(w[k:k + n])]
        assert found[i] == (len(w), len(hit), sorted(own), bool(hit))
    assert sum(x[3] for x in found.values()) > 5


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    ten = "Où est-ce that one FINDS the 3 old, grey houses"
    items = [(1, "the"), (2, "the old grey houses"), (3, ten)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "the old grey houses"), (2, f"so {ten.lower()} here"), (3, "the")]
    left = without_benchmark(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_counts_of_words_and_lines(documents, texts):
    flat = line_labelling.ChainField(line_labelling.np.append(line_labelling.np.zeros(len(line_labelling.MEASURES)), 1.0),
                                     line_labelling.np.zeros((2, 2)))
    found = {r.doc_id: r for r in line_labelling.label_lines(documents, flat).collect()}
    for i, t in texts.items():
        w = re.findall(SPACED, t or "")
        runs = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {k + d for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(SPACED, x)]
        assert tuple(found[i][1:6]) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                        len(lines) - len(set(lines)), len(again))
        assert found[i].content_share == (1.0 if w else 0.0) and found[i].mostly_content == bool(w)


def test_viterbi_finds_the_likeliest_labels():
    import itertools

    rnd = random.Random(2)
    for _ in range(50):
        evidence = [rnd.gauss(0, 1) for _ in range(rnd.randint(1, 8))]
        pairs = line_labelling.np.array([[rnd.gauss(0, 1) for _ in range(2)] for _ in range(2)])

        def score(labels, evidence=evidence, pairs=pairs):
            return sum(e for e, x in zip(evidence, labels, strict=True) if x) + sum(
                pairs[int(a), int(b)] for a, b in zip(labels[:-1], labels[1:], strict=True))
        best = max(itertools.product([False, True], repeat=len(evidence)), key=score)
        assert line_labelling.decode(evidence, pairs) == list(best)


def test_licences_by_phrase_and_by_notice(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, f"Some words.\n{notice}"), (2, "Released UNDER the MIT-License; under the mit license"), (3, None), (4, ""),
            (5, "general words of the public in version 3 of a work"), (6, "under the mit"), (7, "license under the mit license")]
    found = {r[0]: tuple(r[1:]) for r in scan_licenses(
        spark.createDataFrame(rows, "doc_id long, text string"), {"under the mit license": "mit"}).collect()}
    assert found[1] == (14, 0, None, None, "", "gpl-3", 1.0)
    assert found[2] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert found[3] == found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][4:] == found[6][4:] == ("", "", 0.0)
    assert found[7][:4] == (5, 1, 1, 1)


def test_all_notices_of_one_text_are_found(spark):
    """Also with every fifth word of the longer ones replaced by another notice's."""
    whole = " and then ".join(text for _, text, _ in NOTICES)
    pairs = [f"{a} {b}" for _, a, _ in NOTICES for _, b, _ in NOTICES]
    changed = "redistribution and use in source and binary forms gnu or without foundation are mozilla provided mit the following conditions are met"
    rows = [(-2, f"{whole} {changed}"), (-1, changed), *enumerate(pairs)]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {}).collect()}
    assert found[-2] == ",".join(sorted({label for label, _, _ in NOTICES})) and found[-1] == "bsd"
    for k in range(len(pairs)):
        own = {NOTICES[k // len(NOTICES)][0], NOTICES[k % len(NOTICES)][0]}
        assert own <= set(found[k].split(","))


def test_quality_is_learned(spark):
    rnd = random.Random(3)

    def text(good: bool) -> str:
        words = ["".join(rnd.choice("etaoinsh") for _ in range(rnd.randint(2, 8))) for _ in range(rnd.randint(30, 90))]
        return " ".join(w if good else rnd.choice([w + "%%%", w.upper() + "!!", w + " |"]) for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2] + [(1000, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality_scores(documents, labels).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == q for i, _, q in rows if i % 2 == 0) >= 295
    field = line_labelling.train(documents, labels)
    kept = {r.doc_id: r.mostly_content for r in line_labelling.label_lines(documents, field).collect()}
    assert sum(kept[i] == q for i, _, q in rows if i % 2 == 0) >= 290
    none = quality_scores(documents, labels.limit(0)).collect()
    assert {r.score for r in none} == {0.5}


def test_lines_are_learned_from_long_texts(spark):
    rnd = random.Random(6)

    def text(good: bool, lines: int) -> str:
        return "\n".join(" ".join("".join(rnd.choice("etaoinsh") for _ in range(5)) + ("" if good else "%% |")
                                  for _ in range(12 if good else 2)) for _ in range(lines))

    for good_lines, bad_lines in ((60, 60), (60, 10)):
        rows = [(i, text(i % 2 > 0, good_lines if i % 2 else bad_lines)) for i in range(200)]
        documents = spark.createDataFrame(rows, "doc_id long, text string")
        labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int")
        found = line_labelling.label_lines(documents, line_labelling.train(documents, labels)).collect()
        assert {r.doc_id: r.mostly_content for r in found} == {i: i % 2 > 0 for i, _ in rows}
    # no text of one label has any lines
    blank = spark.createDataFrame([(i, t if i % 2 else "") for i, t in rows], "doc_id long, text string")
    assert line_labelling.train(blank, labels).items.tolist() == [0.0] * len(line_labelling.MEASURES) + [1.0]


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, label int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(empty).count() == remove_repeats(empty).count() == contamination(empty, benchmark).count() == 0
    assert quality_scores(empty, labels).count() == scan_licenses(empty, {"a b": "c"}).count() == 0
    assert line_labelling.label_lines(empty, line_labelling.train(empty, labels)).count() == 0


def test_documents_survive_an_empty_benchmark(spark, documents, texts):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in contamination(documents, benchmark).collect()} == {0}
    assert hashlib.sha256(b"").hexdigest()[:8] == "e3b0c442"


def test_links_between_distant_blocks_are_found(spark, monkeypatch):
    """A large family of two sizes, whose texts are alike across the sizes only
    in part, gives the same groups as one block."""
    rnd = random.Random(8)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(150):
        own = list(base)
        for _ in range(rnd.choice([0, 2, 5, 9])):
            own[rnd.randrange(len(own))] = f"x{rnd.randrange(10**6)}"
        rows.append((i, " ".join(own[:rnd.choice([100, 104, 112, 120])])))
    table = spark.createDataFrame(rows, "doc_id long, text string").cache()
    whole = {tuple(r) for r in near_duplicates(table, 3, 85).collect()}
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 4)
    assert {tuple(r) for r in near_duplicates(table, 3, 85).collect()} == whole
    assert 1 < len({r[2] for r in whole}) < 150


def test_windows_of_one_hash_are_compared(spark, monkeypatch):
    """Windows that are dealt by the same half of their digest, but differ in the other
    half, are told apart, also where they alternate."""
    monkeypatch.setattr(suffix_dedup, "INDEX_BYTES", 300)
    rnd = random.Random(12)
    footer = " ".join("".join(rnd.choice("abcdefgh") for _ in range(7)) for _ in range(20))
    rows = [(i, f"{rnd.getrandbits(500):x}{footer}{rnd.getrandbits(500):x}") for i in range(60)]
    pieces = suffix_dedup.pieces_to_compare(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 100)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # else one task sees all texts and finds the repeats at once
    windows = pieces.where("octet_length(piece) = 8").toArrow()
    spark.conf.unset(coalesce)

    def repeats(table) -> set[tuple[int, int]]:
        batches = table.sort_by([(c, "ascending") for c in ("anchor", "doc_id", "start")]).to_batches(max_chunksize=97)
        return {(doc, k) for batch in suffix_dedup._compare(100)(iter(batches))
                for doc, start, stop in zip(*(c.to_pylist() for c in batch.columns)) for k in range(start, stop)}

    apart = repeats(windows)
    together = repeats(windows.set_column(0, "anchor", pa.array([5] * len(windows), pa.int64())))
    texts = dict(rows)
    assert together == apart and len(apart) > 1000
    assert all(texts[doc].index(footer) - 8 <= k < texts[doc].index(footer) + len(footer) + 8 for doc, k in apart)


@pytest.mark.parametrize("length", [102, 32, 0])
def test_lengths_that_cannot_be_compared_are_refused(empty, length):
    with pytest.raises(ValueError, match="multiple of 4"):
        remove_repeats(empty, length)


def test_pipeline_keeps_any_columns(spark):
    passage = "this passage of more than one hundred bytes is found in both of the documents, word for word, as it is here"
    rows = [(1, f"first {passage}", 7, True), (2, f"second{passage.join('  ')}end", 8, False), (3, passage, 9, None), (4, None, 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest int, cut boolean")
    left = without_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: (r.text, r.rest, r["cut"]) for r in left.collect()} == {
        1: rows[0][1:], 2: ("second end", 8, False), 4: (None, 1, None)}


def test_footers_of_good_texts_are_boilerplate(spark):
    """Menus below good texts are marked, and the text around them isn't; copies of whole
    texts are no menus."""
    rnd = random.Random(9)

    def sentence(n: int) -> str:
        return " ".join("".join(rnd.choice("etaoinsh") for _ in range(rnd.randint(2, 8))) for _ in range(n)) + "."

    menus = ["Home | News | Contact | Help", "ABOUT | LEGAL | PRIVACY | COOKIES", "Share | Print | Save | Top"]
    good = ["\n".join([*(sentence(12) for _ in range(6)), menus[i % 3]]) for i in range(150)]
    good += [good[0]] * 50
    bad = ["\n".join(f"%% {sentence(3)} $$ && ##" for _ in range(5)) for _ in range(200)]
    rows = list(enumerate(good + bad))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in rows if i % 2], "doc_id long, label int")
    found = {r.doc_id: r for r in line_labelling.label_lines(documents, line_labelling.train(documents, labels)).collect()}
    for i, text in rows:
        n, menu = len(text.split()), len(text.split("\n")[-1].split())
        assert found[i].content_share == pytest.approx((n - menu) / n if i < 200 else 0, abs=1e-9)
    mixed = spark.createDataFrame([(1, f"{good[3]}\n{bad[3]}")], "doc_id long, text string")
    share = line_labelling.label_lines(mixed, line_labelling.train(documents, labels)).first().content_share
    assert 0 < share < 1


def test_licences_with_inserted_words(spark):
    lesser = "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"
    rows = [(1, "This work is hereby licensed under the GNU General Public License version 3"), (2, f"Use it {lesser}, version 3."),
            (3, "SPDX-License-Identifier: Apache-2.0"), (4, "This work is licensed under a Creative Commons "
                                                          "Attribution-ShareAlike 4.0 International License"), (5, "a license and a work")]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {}).collect()}
    assert found == {1: "gpl-3", 2: "lgpl", 3: "apache-2", 4: "cc-by-sa", 5: ""}


def test_whole_licences_can_be_given(spark):
    """A long made-up licence is found with a name put in and every tenth word changed."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 9))) for _ in range(600)]
    changed = [w if k % 10 else "other" for k, w in enumerate(words)]
    key = " ".join(words[101:109])
    text = " ".join([*changed[:50], "Some", "Company", "Limited", *changed[50:]])
    rows = [(1, f"before {text} after"), (2, " ".join(changed[:400])), (3, text.replace(words[105], "missing"))]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {}, [("house", " ".join(words), [key])])
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "house", 2: "", 3: ""}
