import os
import random

import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts: prose, near and exact copies, junk, nulls, empty and very long ones, one shared passage."""
    rng = random.Random(7)
    words = ["".join(rng.choice(["the", "on", "ti", "er", "an", "st", "lo"]) for _ in range(rng.randint(1, 4))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    texts = [None, "", " \n\t", "one", "One two THREE four", "one two three four", "日本語 é ß", "x" * 5000]
    for i in range(60):
        text = prose(rng.randint(20, 200))
        texts.append(text + (f"\n{passage}\n" + prose(30) if i % 4 == 0 else ""))
        if i % 3 == 0:
            texts.append(text if i % 2 else text.replace(" ", "  ", 1) + " end")
    texts += [prose(4000), "spam " * 60, "a | b | c |\n" * 20]
    return [(i * 3 + 1, text, "en", None if i % 11 == 0 else f"src{i % 5}", 0 if text is None else len(text), i) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id bigint, text string, lang string, source string, n_chars bigint, score int").repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
