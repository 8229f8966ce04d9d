"""Classifiers and mixing shares against plain calculations, and all operators on empty tables, long texts and repeated rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
from math import log

import numpy as np
import pytest

from spendcast.llm import ngramtrie
from spendcast.llm.decontamination import find_leaks
from spendcast.llm.divergence import source_divergence
from spendcast.llm.htmltext import extract_text
from spendcast.llm.lexical import rank_documents
from spendcast.llm.minhash import similar_groups
from spendcast.llm.mixing import apportion, mix_sources, source_targets
from spendcast.llm.quality import LineField, score_quality
from spendcast.llm.simhash import near_duplicate_groups
from spendcast.llm.substrings import remove_repeats
from spendcast.llm.tokencount import count_tokens
from spendcast.llm.toxicity import ExampleIndex, score_toxicity

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCUMENT = "doc_id long, text string, lang string, source string"


def test_nearest_examples_equal_those_of_comparing_all():
    rng = random.Random(2)

    def counts(features: int) -> tuple[tuple[int, int], ...]:
        return tuple(sorted({f: rng.randint(1, 4) for f in rng.choices(range(features), k=rng.randint(1, 6))}.items()))

    for _ in range(60):
        features, size = rng.randint(1, 30), rng.randint(1, 300)
        examples = [counts(features) for _ in range(size)]
        held = np.array([sum(f in dict(x) for x in examples) for f in range(features)], dtype=float)

        def vector(x, held=held, size=size, features=features):
            out = np.zeros(features)
            for f, n in x:
                out[f] = (1 + log(n)) * (log((1 + size) / (1 + held[f])) + 1)
            return out / np.sqrt(out @ out)

        ids = rng.sample(range(1000), size)
        index = ExampleIndex(ids, [i % 2 for i in ids], examples, held, size)
        asked = counts(features)
        cosines = {i: round(float(vector(x) @ vector(asked)), 12) for i, x in zip(ids, examples, strict=True)}
        nearest = sorted((i for i in ids if cosines[i] > 0), key=lambda i: (-cosines[i], i))[:7]
        rows, found = index.nearest(index.weigh(asked), 7)
        assert index.ids[rows].tolist() == nearest
        assert found == pytest.approx([cosines[i] for i in nearest])


def test_line_marginals_equal_those_of_all_labellings():
    rng = np.random.default_rng(3)
    first = np.cumsum([0, 1, 5, 2, 7, 1])
    features = rng.normal(size=(first[-1], 3))
    field = LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    good, steps = field.marginals(features, first)
    expected_good, expected_steps = np.zeros(first[-1]), np.zeros((2, 2))
    for a, b in itertools.pairwise(first):
        every = list(itertools.product((0, 1), repeat=b - a))
        score = [features[a:b] @ field.unary @ x + sum(field.steps[i, j] for i, j in itertools.pairwise(x)) for x in every]
        chance = np.exp(score) / np.exp(score).sum()
        for x, p in zip(every, chance, strict=True):
            expected_good[a:b] += p * np.array(x)
            for i, j in itertools.pairwise(x):
                expected_steps[i, j] += p
    assert good == pytest.approx(expected_good) and steps == pytest.approx(expected_steps)


def test_quotas_go_to_the_highest_quotients(spark):
    rng, rows, expected = random.Random(4), [], {}
    for group in range(25):
        shares = [float(rng.choice([0, 1, 5, 5, 40, 1000, rng.randint(1, 9999)])) for _ in range(rng.randint(1, 12))]
        seats = rng.choice([0, 1, 7, 200])
        quota = [0] * len(shares)
        for _ in range(seats if any(shares) else 0):
            quota[max(range(len(shares)), key=lambda u: (shares[u] / (2 * quota[u] + 1), -u))] += 1
        rows += [(group, u, share, seats) for u, share in enumerate(shares)]
        expected |= {(group, u): n for u, n in enumerate(quota)}
    units = spark.createDataFrame(rows, "g long, unit long, share double, seats long")
    assert {(r.g, r.unit): r.quota for r in apportion(units, ["g"], "share", "seats").collect()} == expected


def test_targets_share_the_excess_until_none_is_above_its_limit(spark):
    rng = random.Random(5)
    for sizes in ([100], [1000, 1, 1], [rng.randint(0, 500) for _ in range(9)]):
        names = [*(f"s{i}" for i in range(len(sizes) - 1)), None]
        weights = [(3, 1, 2)[i % 3] for i in range(len(sizes))]
        target, free = [0.0] * len(sizes), set(range(len(sizes)))
        while free:
            rest = 1.5 * sum(sizes) - sum(target[i] for i in range(len(sizes)) if i not in free)
            given = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
            above = {i for i in free if given[i] > 2 * sizes[i]}
            for i in free:
                target[i] = 2.0 * sizes[i] if i in above else given[i]
            free = free - above if above else set()
        table = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2).collect()}
        assert found == pytest.approx(dict(zip(names, target, strict=True)))


def test_models_with_too_many_contexts_are_refused(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    monkeypatch.setattr(ngramtrie, "MOST_CONTEXTS", 5)
    with pytest.raises(ValueError, match="too many"):
        ngramtrie.score_texts(docs, docs)
    assert ngramtrie.score_texts(docs, docs, order=1).count() == 1


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(i, f"some {'stupid' if i % 2 else 'kind'} words number w{i} of a text", i % 2) for i in range(40)]
    return spark.createDataFrame(rows, "id long, text string, label int")


def operators(examples, items):
    """Operators that return a row for each document."""
    found = {
        "toxicity": lambda d: score_toxicity(d, examples),
        "quality": lambda d: score_quality(d, examples),
        "language model": lambda d: ngramtrie.score_texts(d, d),
        "passages": remove_repeats,
        "near copies": near_duplicate_groups,
        "similar": similar_groups,
        "mix": mix_sources,
    }
    return found | ({"tokens": lambda d: count_tokens(d, VOCABULARY)} if os.path.exists(VOCABULARY) else {})


def test_empty_tables_give_empty_results(spark, examples):
    docs = spark.createDataFrame([], DOCUMENT)
    items = spark.createDataFrame([(1, "a benchmark item")], "item_id long, text string")
    for name, operator in operators(examples, items).items():
        assert operator(docs).collect() == [], name
    assert find_leaks(docs, items).collect() == rank_documents(docs, items).collect() == source_divergence(docs).collect() == []
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_long_texts_and_repeated_rows(spark, examples):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(20_000)]
    item = " ".join(rng.choices(words, k=20))
    long = f"{' '.join(rng.choices(words, k=500_000))} {item}"  # 3 MB
    rows = [(1, long, "en", "a"), (1, long, "en", "a"), (2, None, None, None), (3, "short", "en", "b"), (3, "short", "en", "b")]
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(3).checkpoint()
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    for name, operator in operators(examples, items).items():
        out = operator(docs).collect()
        assert sorted(r.doc_id for r in out) == [1, 1, 2, 3, 3], name
        if name != "mix":  # which may take one of two equal rows once more than the other
            assert len({str(r) for r in out}) == 3, name
    assert {(r.doc_id, r.item_id, r.first_word) for r in find_leaks(docs, items).collect()} == {(1, 1, 500_000)}
    page = f"<body><nav><a href='/'>Home</a></nav><article><h1>Title</h1>{f'<p>{item}, and more.</p>' * 20_000}</article></body>"
    pages = spark.createDataFrame([(1, "u", page), (1, "u", page)], "page_id long, url string, html string")
    assert [r.n_chars for r in extract_text(pages).collect()] == [5 + 20_000 * (len(item) + 12)] * 2
