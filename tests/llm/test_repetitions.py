"""Repeating stretches of words against a search of every period, and the text without them."""

import random
import re

import pytest

from couponflow.llm.jobs import describe_runs
from couponflow.llm.repetitions import repeated_stretches


def expected_runs(words):
    """For every period, the longest stretches of words that equal the word one period on."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        low = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - low >= max(6, 4 * q):
                    found.setdefault((low, i + q), q)
                low = i + 1
    return sorted((low, high - low, q) for (low, high), q in found.items())


def check(found, texts):
    for i, text in enumerate(texts):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        runs = expected_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, (i, text[:200])
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert found[i].collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i].n_words == len(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: few different words in random order, repeats within repeats, and odd ones."""
    rng = random.Random(5)
    out = ["", None, " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "a b a b a b a", "x " * 3000, "a\tb\n" * 700 + "c", "ä é " * 40]
    for _ in range(150):
        out.append(" ".join(rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 120))))
    for _ in range(80):
        word = lambda n: " ".join(rng.choice("abcdefghij") for _ in range(n))
        inner = (word(rng.randint(1, 4)) + " ") * rng.randint(1, 9) + word(rng.randint(0, 3))
        out.append(f"{word(rng.randint(0, 30))} " + f"{inner} " * rng.randint(1, 9) + word(rng.randint(0, 30)))
    signs = [bin(i).count("1") % 2 for i in range(4096)]  # no part of it repeats three times, though many hashes think so
    out.append(" ".join("ab"[s] for s in signs))
    return out


def test_runs_equal_a_search_of_every_period(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    check({r.id: r for r in repeated_stretches(docs).collect()}, texts)


def test_run_that_repeats_most(spark):
    texts = ["z z z z z z y a b a b a b a b a b a b a b", "a b a b a b a b c c c c c c c", "one two", None]
    rows = describe_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in sorted(rows)] == [(2, 7, 14, 2, 7000), (2, 8, 7, 1, 7000), (0, None, None, None, None), (0, None, None, None, None)]


def test_columns_stay_and_empty_tables(spark, no_docs):
    docs = spark.createDataFrame([(None, "a " * 9, 7, 1), (None, "a " * 9, 7, 1)], "doc_id bigint, text string, runs int, low int")
    found = repeated_stretches(docs)
    assert found.columns == ["doc_id", "low", "n_words", "runs", "collapsed"]
    assert [(r.low, r.collapsed) for r in found.collect()] == [(1, "a")] * 2
    assert repeated_stretches(no_docs).count() == 0
