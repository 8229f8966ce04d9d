"""Source audit, min-max near-duplicates and lexical search against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spendcast.llm import decontamination, divergence, htmltext, lexical, minhash, vptree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def documents(spark, rows):
    """Adds columns whose names the operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, size string, term string, rank string, node string"
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], schema)


def odd_rows(words: int = 12, count: int = 60, longest: int = 25, seed: int = 4) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = [f"w{chr(97 + i)}" for i in range(words - 3)] + ["Été", "ÉTÉ", "x9-y"]
    texts = [None, "", " \n", "... 12 ...", "É\x85x A b", "WORD word " * 5000]
    texts += [" ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(1, longest))) for _ in range(count)]
    texts += texts[6:10]
    return [(i, t, ("en", "de", None)[i % 3], ("a", "b", None, "c")[i % 4]) for i, t in enumerate(texts)]


def divergence_by_hand(rows: list[tuple], top: int) -> set[tuple]:
    found: dict[str, dict[str, Counter]] = {}
    held: dict[str, Counter] = {}
    for _, text, lang, source in rows:
        terms = LETTERS.findall(lower(text))
        found.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, sources in found.items():
        kept = sorted((t for t, n in held[lang].items() if n >= 3), key=str.encode)

        def share(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        whole = share(sum(sources.values(), Counter()))
        for a, counts in sources.items():
            p = share(counts)
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), b) for b in sources if b != a for q in [share(sources[b])]]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if counts[t] and p[t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, a, part, item, -v, i + 1) for i, (v, item) in enumerate(values)}
    return out


@pytest.mark.parametrize("cells", [1 << 22, 8])
def test_divergence_equals_that_of_all_terms_one_by_one(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "PART_CELLS", cells)
    rows = odd_rows() + [(900, None, "fr", "a"), (901, "seul", "fr", "b")]
    got = divergence.source_divergence(documents(spark, rows), top=3).collect()
    assert {tuple(r) for r in got} == divergence_by_hand(rows, 3) and len(got) == len({tuple(r) for r in got})
    assert divergence.source_divergence(documents(spark, [])).count() == 0


def groups_by_hand(rows: list[tuple], shingle: int, percent: int) -> dict[int, tuple]:
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        runs = [tuple(words[k : k + shingle]) for k in range(len(words) - shingle + 1)]
        sets[i] = set(runs or ([tuple(words)] if words else []))
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, other = root[a], root[b]
                root = {i: min(one, other) if r in (one, other) else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize(("shingle", "part"), [(2, 1 << 21), (1, 40)])
def test_groups_equal_those_of_comparing_all_pairs(spark, monkeypatch, shingle, part):
    monkeypatch.setattr(minhash, "PART_SHINGLES", part)
    rng = random.Random(1)
    rows = odd_rows(count=20)
    for _ in range(12):  # families of edited copies, at similarities around the limit
        text = [f"t{rng.randrange(400)}" for _ in range(30)]
        for _ in range(6):
            edited = [w if rng.random() > 0.05 else "new" for w in text]
            rows.append((len(rows), " ".join(edited), "en", "a"))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.similar_groups(documents(spark, rows), shingle).collect()}
    assert got == groups_by_hand(rows, shingle, 80)


def test_min_max_agreement_estimates_similarity():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    a, b = values[:2000], values[500:2500]  # 1500 of 2500 shared
    agree = 0
    for pick in (np.min, np.max):
        agree += (pick(minhash._FACTORS[:, None] * a, axis=1) == pick(minhash._FACTORS[:, None] * b, axis=1)).sum()
    assert agree / (2 * len(minhash._FACTORS)) == pytest.approx(0.6, abs=0.12)


def ranks_by_hand(rows: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    docs = {i: Counter(TERM.findall(lower(text))) for i, text, *_ in rows}
    docs = {i: c for i, c in docs.items() if c}
    count, length = len(docs), sum(c.total() for c in docs.values())
    held = Counter(t for c in docs.values() for t in c)
    out = []
    for item, text in items:
        scores = Counter()
        for t in TERM.findall(lower(text)):
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1)))
            for i, c in docs.items():
                m = 75 + 25 * c.total() * count // length
                scores[i] += weight * (10**9 * c[t] // (1000 * c[t] + 12 * m)) if c[t] else 0
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("block", [1_000_000, 10])
def test_search_ranks_as_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical, "_SCORES_TOGETHER", 30)
    rows = odd_rows()
    items = [(1, "wa wb WA 9"), (2, "Été-x9"), (3, None), (4, "..."), (5, "unseen"), (6, "word 12 É\x85x")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = lexical.rank_documents(documents(spark, rows), table, top=5)
    assert sorted(map(tuple, got.collect())) == ranks_by_hand(rows, items, 5)
    assert lexical.rank_documents(documents(spark, []), table).count() == 0
    assert lexical.rank_documents(documents(spark, rows), table.where("false")).count() == 0


def test_vectors_of_one_direction_tie_by_id(spark):
    rng = np.random.default_rng(3)
    one = rng.integers(1, 9, 8).astype(float)
    rows = [(i, (one * 2.0 ** (i % 40 - 20)).tolist()) for i in range(40)] + [(50 + i, rng.normal(size=8).tolist()) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vptree.nearest_vectors(vectors, vectors.where("vec_id in (0, 30)"), k=5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [
        *[(0, n + 1, v) for n, v in enumerate((1, 2, 3, 4, 5))], *[(30, n + 1, v) for n, v in enumerate((0, 1, 2, 3, 4))]
    ]


def test_relaxed_vector_search_still_finds_most(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 6))
    rows = [(i, (centres[i % 20] + 0.2 * rng.normal(size=6)).tolist()) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact, relaxed = (
        {(r.query_id, r.vec_id) for r in vptree.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), relax=f).collect()} for f in (1.0, 1.5)
    )
    assert len(exact & relaxed) >= 0.9 * len(exact)


LONG = "A long paragraph, with commas, and more words than any other part of the page has to offer."
PAGES = {
    "title and short article beside the first": (
        f"<main><h1>Title</h1><article><p>{LONG}</p></article><article><p>Brief.</p></article></main>", ["Title", LONG, "Brief."]
    ),
    "scraps around an article of plain elements": (
        f"<div>About this site</div><div><h1>Title</h1><p>{LONG}</p><p>Short.</p></div><div>Call us now</div>", ["Title", LONG, "Short."]
    ),
    "header by id": (f'<div id="header"><b>Our site</b></div><div><h1>Title</h1><p>{LONG}</p></div>', ["Title", LONG]),
    "formula": (f"<article><p>{LONG}</p><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p></article>", [LONG, "So x=1."]),
    "teasers in an article of their own": (
        f'<article><p>{LONG}</p></article><article><a href="/1">Read this</a> <a href="/2">or that</a></article>', [LONG]
    ),
}


@pytest.mark.parametrize("case", PAGES)
def test_page_layouts(case):
    page, expected = PAGES[case]
    assert htmltext.main_text(f"<html><body>{page}</body></html>").split("\n") == expected


def test_page_text_depends_on_the_scores(monkeypatch):
    page, expected = PAGES["scraps around an article of plain elements"]
    score = htmltext._Element.score
    monkeypatch.setattr(htmltext._Element, "score", lambda element: -score(element))
    assert htmltext.main_text(page).split("\n") != expected


def test_leaks_equal_those_of_aligning_every_item_with_every_document(spark):
    rng = random.Random(11)
    vocabulary = [f"v{i}" for i in range(60)]
    items = [(n, " ".join(rng.choices(vocabulary, k=n))) for n in range(1, 41)]
    docs = []
    for _, text in items * 4:  # words replaced, left out and added, in growing numbers
        words, damage = text.split(), rng.choice((0.1, 0.25, 0.4))
        for i in range(len(words)):
            if rng.random() < damage:
                words[i] = rng.choice(("other", "", f"{words[i]} more", f"more {words[i]}"))
        around = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(2)]
        docs.append((len(docs), f"{around[0]} {' '.join(words)} {around[1]}"))
    expected = {}
    number = {}
    for i, text in docs:
        found = np.array([number.setdefault(w, len(number)) for w in text.split()])
        for item, own in items:
            score = decontamination.align(np.array([number.setdefault(w, len(number)) for w in own.split()]), found)[0] / item
            if score >= 0.5:
                expected[i, item] = score
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(*tables).collect()} == expected
