"""Corpus operators against brute force, with odd rows: nulls, empty and repeated texts, extra columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash

from spendcast.llm.calibration import labelled_sample, without_copies
from spendcast.llm.decontamination import find_leaks
from spendcast.llm.htmltext import extract_text, main_text
from spendcast.llm.mixing import mix_sources
from spendcast.llm.ngramtrie import score_texts
from spendcast.llm.quality import score_quality
from spendcast.llm.simhash import near_duplicate_groups
from spendcast.llm.substrings import SuffixAutomaton, remove_repeats
from spendcast.llm.tokencount import PrefixCounter, count_tokens
from spendcast.llm.toxicity import score_toxicity
from spendcast.llm.vptree import nearest_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, id string, score string, source string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def texts(count: int = 80, letters: str = "abcd", longest: int = 40, seed: int = 3) -> list[tuple]:
    """Random word sequences with repeats, nulls and blanks, and columns whose names the operators use themselves."""
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " \n ", "É\x85x A b", "word " * 3000]
    out += [" ".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(count)]
    out += out[5:9]
    return [(i, t, "x", "y", ("s1", None, "s0", "")[i % 4]) for i, t in enumerate(out)]


def documents(spark, rows):
    return spark.createDataFrame(rows, DOC)


@pytest.mark.parametrize("window", [2, 3, 5, 13])
def test_repeats_go_as_by_comparing_all_windows(spark, window):
    rows = texts(letters="abcdef" if window < 4 else "ab")
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    got = {r.doc_id: r for r in remove_repeats(documents(spark, rows), window).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert WORD.findall(got[i].text) == [w for k, w in enumerate(words) if k not in gone]
        assert gone or got[i].text == (text or "")


def test_suffix_automaton_finds_longest_matches():
    rng = random.Random(1)
    for _ in range(200):
        automaton = SuffixAutomaton()
        known = [[rng.randint(0, 2) for _ in range(rng.randint(1, 9))] for _ in range(3)]
        for sequence in known:
            automaton.add(sequence)
        parts = {tuple(s[i:j]) for s in known for i in range(len(s)) for j in range(i, len(s) + 1)}
        asked = [rng.randint(0, 3) for _ in range(12)]
        expected = [max(k for k in range(end + 1) if tuple(asked[end - k : end]) in parts) for end in range(1, 13)]
        assert automaton.matches(asked) == expected


def test_near_duplicates_match_all_pairs(spark):
    rows = texts(letters="abc", longest=12)
    prints = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(documents(spark, rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_language_model_counts_and_base_score(spark):
    rows = texts()
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id % 3 > 0")).collect()}
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, text, *_ in rows}
    counts = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    norm = counts.total() + len(counts) + 1
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].train_tokens) == (len(words), counts.total())
        assert got[i].n_known == sum(counts[w] > 0 for w in words)
        assert got[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / norm) for w in words))
        assert got[i].score <= 1e-9
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_language_model_knows_word_sequences_seen_once(spark):
    rows = texts(letters="abcdefghijklmnop")
    docs = documents(spark, rows)
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, text, *_ in rows}
    seen = Counter(tuple(words[k : k + n]) for i, words in tokens.items() if i % 3 for n in (1, 2, 3) for k in range(len(words) - n + 1))
    after: dict[tuple, list[int]] = {}
    for run, times in seen.items():
        after.setdefault(run[:-1], []).append(times)
    norm = sum(after[()]) + len(after[()]) + 1
    for r in score_texts(docs, docs.where("doc_id % 3 > 0")).collect():
        words, expected = tokens[r.doc_id], 0.0
        for k in range(len(words)):
            chance = (seen[(words[k],)] + 1) / norm
            for context in (tuple(words[k - n : k]) for n in (1, 2) if n <= k):
                if times := after.get(context):
                    chance = max(seen[(*context, words[k])] - 0.75, 0) / sum(times) + 0.75 * len(times) / sum(times) * chance
            expected += log10(chance)
        assert r.score == pytest.approx(expected, abs=0.03 * len(words))  # probabilities are kept in steps of 8 %


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary file in TOKENIZER_DIR")
def test_token_counts_of_all_prefixes_match_the_library(spark):
    from tokenizers import Tokenizer

    library, counter = Tokenizer.from_file(VOCABULARY), PrefixCounter(VOCABULARY)
    for text in ("It's worthless, isn't it?  12 \n\n x", "naïve 漢字🙂 été", "a<|endoftext|>b"):
        for end in range(len(text) + 1):
            assert counter.count(text[:end]) == len(library.encode(text[:end], add_special_tokens=False).ids)
    for piece in ("worthlessness", " antidisestablishment"):
        counts = [len(library.encode(piece[:n], add_special_tokens=False).ids) for n in range(len(piece) + 1)]
        assert counter.piece_counts(piece.encode()) == counts
    rows = texts()
    for r in count_tokens(documents(spark, rows), VOCABULARY, limit=20).collect():
        text = rows[r.doc_id][1] or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert r.over_limit == (r.n_tokens > 20) and r.n_bytes == len(text.encode())
        assert counter.count(text[: r.limit_chars]) <= 20 and (r.over_limit or r.limit_chars == len(text))


def test_vectors_match_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(600, 8)).astype(np.float32)
    values[100:300] = values[7]  # many equal vectors: ties go to the smaller id
    rows: list[tuple] = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    rows += [(600, None, "x"), (601, [0.0] * 8, "x"), (602, [float("nan")] * 8, "x"), (603, [None] * 8, "x"), (604, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got: dict[int, list[int]] = {}
    for r in nearest_vectors(table, table.where("vec_id % 50 = 0 or vec_id > 600"), shard_rows=150, block_rows=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    v = values.astype(float)
    for i in range(0, 600, 50):
        score = np.sum(v * v[i], axis=1) / (np.sqrt(np.sum(v * v, axis=1)) * np.sqrt(np.sum(v[i] * v[i])))
        score[i] = -2
        assert got.pop(i) == np.lexsort((np.arange(600), -score))[:5].tolist()
    assert not got


def test_leaks_are_found_exact_and_edited_but_not_by_common_words(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank today"
    edited = item.replace("quick", "slow").replace("river ", "").upper()
    clean = "the old dog sat near the door while it rained over the hills"
    rows = [(1, f"before {item}, after"), (2, f"some words {edited} more"), (3, clean), (4, None), (5, ""), (1, f"before {item}, after")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.first_word) for r in find_leaks(docs, items).collect())
    # The edited copy begins at "brown": a match and a replaced word before it add nothing.
    assert found == [(1, 7, 1), (1, 7, 1), (2, 7, 4)]
    assert find_leaks(docs, items, block_items=1).count() == 3
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_are_found_in_many_equal_edited_copies(spark):
    words = [f"w{k}" for k in range(1, 21)]
    edited = " ".join("other" if k in (4, 8, 12, 16) else f"w{k}" for k in range(1, 21))
    docs = spark.createDataFrame([(i, f"before {edited} after") for i in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert sorted(tuple(r) for r in find_leaks(docs, items).collect()) == [(i, 7, 0.6, 1, 20) for i in range(40)]


def test_mix_meets_its_targets(spark):
    rows = texts(count=400)
    out = mix_sources(documents(spark, rows), shard_words=500).collect()
    sources = {i: s for i, *_, s in rows}
    total = sum(r["size"] for r in out)
    target = {sources[r.doc_id]: r.target for r in out}
    assert len(out) == len(rows) and sum(target.values()) == pytest.approx(1.5 * total)
    for source, wanted in target.items():
        own = [r for r in out if sources[r.doc_id] == source]
        assert own[0].source_size == sum(r["size"] for r in own) and wanted <= 2 * own[0].source_size + 1e-6
        assert sum(r.taken for r in own) == pytest.approx(wanted, abs=0.02 * wanted + 10)
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
    assert sorted(out) == sorted(mix_sources(documents(spark, rows[::-1]), shard_words=500).collect())


def _labelled(spark, bad):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows = [(i, bad(" ".join(rng.choices(words, k=30))) if i % 4 == 0 else ".\n".join(" ".join(rng.choices(words, k=9)) for _ in range(4))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600) if i % 3], "doc_id long, label int")
    return docs, labelled_sample(docs, labels, "label", 500)


def _held_out_accuracy(scored) -> float:
    rows = [r for r in scored.collect()]
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id < 600]
    return sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in held) / len(held)


def test_toxicity_of_held_out_texts(spark):
    insults = ["stupid", "clown", "worthless"]
    docs, examples = _labelled(spark, lambda t: f"{t} {insults[len(t) % 3]} {insults[len(t) % 2]}")
    assert _held_out_accuracy(score_toxicity(docs, examples)) > 0.97
    assert {r.score for r in score_toxicity(docs, examples.limit(0)).collect()} == {0.25}


def test_near_copies_with_different_labels_both_teach(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text, 0), (2, text, 0), (3, text, 1), (4, text, 1), (5, "another text of a few words", 0)]
    examples = spark.createDataFrame(rows, "id long, text string, label int")
    assert sorted((r.id, r.label) for r in without_copies(examples).collect()) == [(1, 0), (3, 1), (5, 0)]


def test_quality_of_held_out_texts(spark):
    docs, examples = _labelled(spark, lambda t: "A good line comes first.\n" + t.replace(" ", " | "))
    assert _held_out_accuracy(score_quality(docs, examples)) > 0.97
    assert {r.score for r in score_quality(docs, examples.limit(0)).collect()} == {0.5}


def test_article_is_kept_and_furniture_dropped(spark):
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/x">Menu</a></nav><div class="ad">Buy, now</div>'
        '<div id="content"><h2>Title</h2><p>First, part<br>of&nbsp;it &amp; more<p>Second <b>bold</b>er.</p><script>var a="</p>";</script></div>'
        '<div class="comments"><p>A reader, long and loud, says that, well, nothing</p></div><form><p>Name</p></form><footer>&copy; x</footer>'
    )
    assert main_text(page) == "Title\nFirst, part of it & more\nSecond bolder."
    pages = spark.createDataFrame([(1, None, page, "x"), (2, "u", None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x"), (5, "u", "a < b", "x")], "page_id long, url string, html string, text string")
    assert {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()} == {
        1: (main_text(page), len(main_text(page))), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("a < b", 5),
    }


def test_pages_of_plain_elements_keep_titles_and_short_sections():
    long = "A long paragraph, with commas, and more words than any other part of the page has to offer."
    links = '<div><a href="/1">One page</a> <a href="/2">Another page</a></div>'
    page = (
        f"<body>{links}<div><h1>Title</h1><p>Short lead.</p><div><h2>First</h2><div>{f'<p>{long}</p>' * 4}</div></div>"
        f"<pre>x = 1</pre><blockquote>Quoted.</blockquote><div><h2>Second</h2><div>Brief.</div></div>{links}</div>"
    )
    assert main_text(page).split("\n") == ["Title", "Short lead.", "First", *[long] * 4, "x = 1", "Quoted.", "Second", "Brief."]
    assert main_text(f"<div><h1>Title</h1><div>{long}</div></div>") == f"Title\n{long}"


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert remove_repeats(docs).count() == near_duplicate_groups(docs).count() == mix_sources(docs).count() == 0
    assert score_texts(docs, docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, vectors).count() == 0
