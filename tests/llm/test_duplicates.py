"""Near-duplicate classes, repeated passages and fingerprints against brute force."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from couponflow.llm import fingerprints, neighbours, passages
from couponflow.llm.components import components
from couponflow.llm.marks import is_marked, marks
from couponflow.llm.ngram_join import _pairs_between, _pairs_with_room, jaccard_classes
from couponflow.llm.passages import remove_repeats
from couponflow.llm.suffixes import equal_runs
from couponflow.llm.text import texts_of


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_jaccard_classes_equal_all_pairs(docs, corpus):
    sets = {row[0]: shingles(row[1]) for row in corpus}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(links) > 10
    expected = smallest(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_classes(docs).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}


def test_jaccard_classes_of_nothing(no_docs):
    assert jaccard_classes(no_docs).count() == 0


def test_only_sets_that_share_enough_early_ngrams_are_compared(spark):
    opening = {1: range(41), 2: [*range(100, 140), 0], 3: [0, *range(200, 240)], 4: [*range(35), *range(300, 306)]}
    rows = [(gram, node, node, 200, place) for node, grams in opening.items() for place, gram in enumerate(grams)]
    entries = spark.createDataFrame(rows, "gram bigint, node bigint, component bigint, n bigint, place int")
    assert [(r.a, r.b) for r in _pairs_between(entries, 80).collect()] == [(1, 4)]


def test_marks_keep_all_rows_with_a_partner(spark):
    ids = spark.createDataFrame([(i,) for i in [*range(-5000, 5000), 2**63 - 1, -(2**63), None]], "doc_id bigint")
    partners = ids.where("doc_id % 7 = 3 OR abs(doc_id / 2) > 5000")
    found = {r.doc_id for r in ids.where(is_marked(marks(partners, "doc_id"), "doc_id")).collect()}
    assert found == {r.doc_id for r in partners.collect()}


@pytest.mark.parametrize("links", [[], [(1, 2), (2, 1), (3, 3)], [(i, i + 1) for i in range(1, 40)], [(50, i) for i in range(1, 40)] + [(60, 61)]])
def test_components(spark, links):
    nodes = {x for a, b in links if a != b for x in (a, b)}
    found = components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert sorted((r.node, r.component) for r in found.collect()) == sorted(smallest(nodes, [x for x in links if x[0] != x[1]]).items())


@pytest.mark.parametrize("limit", [passages.PART_STRETCHES, 1])
def test_remaining_bytes_equal_brute_force(docs, corpus, monkeypatch, limit):
    monkeypatch.setattr(passages, "PART_STRETCHES", limit)
    seen, expected = set(), {}
    for doc_id, text, *_ in corpus:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(data, gone) if not g))
    assert sum(x[1] for x in expected.values()) > 5000
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert found == expected


def test_suffixes_in_order():
    strings = [bytes((i * j) % 3 for j in range(12)) for i in range(50)] + [b"a" * 12] * 3 + [b"a" * 11 + b"b"]
    runs = list(equal_runs(strings))
    assert [strings[run[0]] for run in runs] == sorted(set(strings))
    assert sorted(i for run in runs for i in run) == list(range(len(strings)))


def test_fingerprints_tell_versions_from_neighbours(docs, corpus):
    pairs = neighbours.with_next(docs.select("doc_id", "text").na.fill(""), "doc_id", "text", "following")
    rows = {r.doc_id: r for r in pairs.collect()}
    texts = [row[1] or "" for row in corpus]
    assert [rows[row[0]].following for row in corpus] == texts[1:] + texts[:1]
    lexicon = fingerprints.learn_lexicon(docs)
    found = fingerprints.fingerprint_versions(pairs.selectExpr("doc_id", "text", "text AS same", "following"), lexicon, "text", {"same": "same", "following": "next"}).collect()
    assert all(r.near_same == 1 and r.fingerprint == r.same_fingerprint and 0 <= r.near_next <= 1 for r in found)
    assert len({(hashlib.sha256(rows[r.doc_id].text.encode()).digest(), r.fingerprint) for r in found}) == len(set(texts))


@pytest.mark.parametrize("changed", [0, 6])
def test_fingerprints_of_a_text_that_a_third_of_the_rows_copy(spark, changed):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(20_000)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    copied, rows = prose(200), []
    for i in range(600):
        text = prose(200)
        if i % 3 == 0:
            at = rng.randrange(200 - changed)
            text = copied[:at] + text[:changed] + copied[at + changed :]
        rows.append((i, " ".join(text), " ".join(text[:150] + prose(50)), " ".join(copied)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, copied string")
    found = fingerprints.fingerprint_versions(docs, fingerprints.learn_lexicon(docs), "text", {"edited": "edited", "copied": "copied"}).collect()
    assert min(r.near_edited for r in found) > 0.2
    assert all((r.near_copied > 0.7) == (r.doc_id % 3 == 0) for r in found)


def test_band_leaves_out_rare_and_common_terms(spark):
    """Made-up words: word k stands in k texts."""
    rows = [(i, " ".join(f"w{k}" for k in (1, 2, 3, 7, 8, 9, 200) if i < k) + f" own{i} other{i} third{i} fourth{i}") for i in range(400)]
    lexicon = fingerprints.learn_lexicon(spark.createDataFrame(rows, "doc_id bigint, text string"))
    held = lambda word: lexicon.holds(fingerprints._terms(texts_of(pa.array([word])))[0]).item()
    assert [k for k in (1, 2, 3, 7, 8, 9, 200) if held(f"w{k}")] == [3, 7, 8]
    assert sum(held(f"own{i}") for i in range(400)) == 0


def test_edit_across_the_limit_of_the_band_keeps_texts_alike():
    band, rest = [f"in{i}" for i in range(60)], [f"out{i}" for i in range(200)]
    known = fingerprints._terms(texts_of(pa.array([" ".join(band)])))[0]
    lexicon = fingerprints.Lexicon(np.zeros(1 << fingerprints.SLOT_BITS - 6, np.uint64))
    slot = known >> np.uint64(64 - fingerprints.SLOT_BITS)
    np.bitwise_or.at(lexicon.kept, (slot >> np.uint64(6)).astype(int), np.uint64(1) << (slot & np.uint64(63)))
    versions = [" ".join(rest + band[:n]) for n in (45, 55)]
    few, many = lexicon.fingerprints(texts_of(pa.array(versions)))
    assert few[0] == "0" and many[0] == "1"
    assert fingerprints.likeness(few, many) == fingerprints.likeness(many, few) > 0.7


def test_no_part_grows_with_the_documents_that_share_a_passage(spark, monkeypatch):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    passage, mark = prose(400), passages._marked_rows
    rows = [(i, prose(150) + passage + prose(150)) for i in range(60)]

    def watched(batches):
        for batch in batches:
            assert max(Counter(batch.column("gram").to_pylist()).values(), default=0) <= 20
            yield from mark([batch])

    monkeypatch.setattr(passages, "PART_STRETCHES", 20, raising=False)
    monkeypatch.setattr(passages, "_marked_rows", watched)
    found = {r.doc_id: r.n_removed for r in remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[0] == 0 and all(400 <= found[i] < 410 for i in range(1, 60))


@pytest.mark.parametrize("limit", [passages.PART_STRETCHES, 5])
def test_windows_around_one_frequent_line(spark, monkeypatch, limit):
    """Made-up texts: one line of 90 bytes stands everywhere, and its surroundings agree more or less."""
    monkeypatch.setattr(passages, "PART_STRETCHES", limit)
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    line, before, after = prose(90), prose(80), prose(80)
    rows = []
    for i in range(80):
        left, right = rng.randrange(12), rng.randrange(12)
        rows.append((i, prose(80 - left) + before[80 - left :] + line + after[:right] + prose(80 - right)))
    seen, expected = set(), {}
    for i, text in rows:
        gone = set()
        for start in range(len(text) - 99):
            window = text[start : start + 100]
            if window in seen:
                gone |= set(range(start, start + 100))
            seen.add(window)
        expected[i] = "".join(c for k, c in enumerate(text) if k not in gone)
    assert 20 < sum(len(expected[i]) < 250 for i in expected) < 75
    found = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == expected


def test_passages_of_documents_without_id(spark):
    rng = random.Random(1)
    one, two = ("".join(rng.choice("abcdefgh") for _ in range(n)) for n in (150, 260))
    rows = [(None, one), (None, two), (None, two), (None, None), (7, one + two), (7, one + two)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == [(0, 0, 0), (0, 150, 0), (0, 260, 0), (0, 260, 0), (7, 410, 410), (7, 410, 410)]


def test_a_passage_shared_late_opens_no_pairs(spark):
    """Sets of 100 n-grams must share 89 to be alike enough, so the first shared one has place 11 at most."""
    for place, pairs in ((11, 190), (12, 0)):
        entries = spark.range(20).selectExpr("id AS node", "id AS component", "7L AS gram", "100L AS n", f"{place} AS place")
        assert _pairs_with_room(entries, 80).count() == pairs


def test_pairs_do_not_grow_with_what_they_share(spark):
    """Made-up sets: six of 100 n-grams that share their first 40, so each of the 15 pairs is compared."""
    entries = spark.range(240).selectExpr("id div 40 AS node", "id div 40 AS component", "id % 40 AS gram", "100L AS n", "CAST(id % 40 AS INT) AS place")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan is then a plain tree
    try:
        pairs = _pairs_between(entries, 80)
        assert len(pairs.collect()) == 15
        nodes, joined = [pairs._jdf.queryExecution().executedPlan()], []
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if "Join" in node.nodeName():
                joined.append(node.metrics().apply("numOutputRows").value())
        assert joined and max(joined) == 15
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
