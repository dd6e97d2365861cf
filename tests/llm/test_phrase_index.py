"""Passages of a test set found by the positional index, against a word-by-word search."""

import random
import re

import pyarrow.parquet as pq
import pytest

from couponflow.llm import phrase_index
from couponflow.llm.phrase_index import build_index, find_phrases, mark_contaminated
from couponflow.llm.storage import stored


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def expected_hits(text, items, size):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        terms = words_of(item)
        for low in range(max(1, len(terms) - size + 1) if terms else 0):
            phrase = terms[low : low + size]
            for start in range(len(words) - len(phrase) + 1):
                if words[start : start + len(phrase)] == phrase:
                    hit |= set(range(start, start + len(phrase)))
                    found.add(item_id)
    return len(words), len(hit), found


@pytest.fixture(scope="module")
def items(corpus):
    """Made-up test items: parts of the texts, repeated and overlapping ones, short ones, null and empty."""
    rng = random.Random(3)
    texts = [row[1] for row in corpus if row[1] and len(row[1]) > 200]
    cut = [" ".join(t.split()[k : k + rng.randint(8, 40)]).upper() for t in rng.sample(texts, 12) for k in [rng.randint(0, 10)]]
    rows = [*cut, cut[0], cut[1] + " - " + cut[2], "two three", "SPAM", "b", "no such words anywhere here", None, "", "...", "日本語"]
    return list(enumerate(rows, 5)) + [(5, "spam spam spam"), (None, cut[3])]


@pytest.mark.parametrize(("size", "portion"), [(10, phrase_index.PORTION_WORDS), (4, 100)])
def test_hits_equal_a_search_of_every_place(spark, docs, corpus, items, monkeypatch, size, portion):
    monkeypatch.setattr(phrase_index, "PORTION_WORDS", portion)
    found = mark_contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string"), size).collect()
    expected = {row[0]: expected_hits(row[1], items, size) for row in corpus}
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in found} == {i: (n, h, f - {None}) for i, (n, h, f) in expected.items()}
    assert all(set(r["items"]) <= set(r.near_items) for r in found)
    assert sum(r.n_hit > 0 for r in found) > 10


def test_near_phrases(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = ["x " + phrase, phrase.replace("delta", "delta new"), phrase.replace("epsilon ", ""), " ".join(reversed(phrase.split())), "beta gamma delta", phrase[:30], phrase[30:]]
    index = build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1))
    found = find_phrases(index, spark.createDataFrame([(1, phrase)], "item_id bigint, text string"), slack=2).collect()
    assert sorted((r.doc, r.exact, r.low) for r in found if r.exact) == [(0, True, 1)]
    assert {r.doc for r in found} == {0, 1}  # a word more moves the others by one; a missing word is no match


def test_repeated_and_missing_ids_and_empty_tables(spark, no_docs):
    items = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "one two"), (1, "two one"), (None, "One, two!"), (None, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in mark_contaminated(docs, items, slack=0).collect()) == [(0, 0, 0), (0, 2, 2), (1, 2, 0), (1, 2, 2)]
    assert mark_contaminated(no_docs, items).count() == 0
    assert {r.n_hit for r in mark_contaminated(docs, items.limit(0)).collect()} == {0}


def test_large_rows_are_stored_in_small_row_groups(spark):
    rows = spark.range(40).selectExpr("id", "transform(sequence(1, 12000), x -> xxhash64(id, x)) AS places").coalesce(1)
    saved = stored(rows, "large-rows", row_group_bytes=1 << 20)
    [path] = saved.inputFiles()
    groups = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert groups.num_rows == 40 and max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 1 << 21
