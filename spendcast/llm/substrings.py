"""Remove passages that an earlier document has already, by suffix automata.

A word goes if it lies in a run of ``window`` words that also occurs in a
document with a smaller id. One automaton for the whole corpus would not fit
anywhere, so it is cut into shards of reference passages:

1. Every window is known by the smallest hash among its short runs of words.
   Equal windows choose the same run. Runs that several documents have
   are assigned to the passage where the first of these documents has them.
2. Documents send the stretches whose runs belong to a passage to its shard.
3. There the stretches stream, by document, through a suffix automaton of the
   stretches before them. It gives at every word the length of the longest match
   that ends there, and so the spans of at least ``window`` words.

Stretches with equal words are one entry of an automaton, so many copies of a
text cost no more than one. Documents and spans meet again by document, and
the text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.packed import pack, runs, shard_count, shard_of, unpack
from spendcast.llm.words import find_words, mix, run_hashes, span_hashes, text_chunks, word_chunks

#: Words of reference text that share an automaton.
PASSAGE = 64


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: list[int]) -> None:
        """Add one sequence; no match runs from one sequence into another."""
        following, link, length = self.next, self.link, self.length
        last = 0
        for symbol in sequence:
            known = following[last].get(symbol)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            if known is None:
                new = len(length)
                following.append({})
                link.append(0)
                length.append(length[last] + 1)
                at = last
                while at >= 0 and symbol not in following[at]:
                    following[at][symbol] = new
                    at = link[at]
                last = new
                if at < 0:
                    continue
                known = following[at][symbol]
                if length[known] == length[at] + 1:
                    link[new] = known
                    continue
            else:
                new, at = -1, last
            copy = len(length)
            following.append(following[known].copy())
            link.append(link[known])
            length.append(length[at] + 1)
            link[known] = copy
            while at >= 0 and following[at].get(symbol) == known:
                following[at][symbol] = copy
                at = link[at]
            if new >= 0:
                link[new] = copy
            else:
                last = copy

    def matches(self, sequence: list[int]) -> list[int]:
        """For each place the length of the longest substring that ends there and was added."""
        following, link, length = self.next, self.link, self.length
        state = size = 0
        found = []
        for symbol in sequence:
            while state and symbol not in following[state]:
                state = link[state]
                size = length[state]
            if symbol in following[state]:
                state = following[state][symbol]
                size += 1
            found.append(size)
        return found


def covered(sizes: list[int], window: int) -> list[tuple[int, int]]:
    """Joined spans of all matches of at least ``window`` words, as (begin, end)."""
    spans: list[tuple[int, int]] = []
    for end, size in enumerate(sizes, 1):
        if size >= window:
            begin = end - size
            while spans and begin <= spans[-1][1]:
                begin = min(begin, spans.pop()[0])
            spans.append((begin, end))
    return spans


def _chosen_runs(hashes: np.ndarray, at: np.ndarray, text_of: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the place of its run with the smallest hash."""
    n = len(text_of)
    if n < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    value = np.full(n, np.iinfo(np.uint64).max)
    value[at] = hashes
    whole = np.flatnonzero(text_of[: n - window + 1] == text_of[window - 1 :])
    view = np.lib.stride_tricks.sliding_window_view(value, window - run + 1)
    return whole, whole + view[: n - window + 1].argmin(axis=1)[whole]


def _entries(ordered: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ordered`` that hold one of ``ids``, and which of ``ids`` each place is for."""
    low, high = np.searchsorted(ordered, ids), np.searchsorted(ordered, ids, side="right")
    n = high - low
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()), np.repeat(np.arange(len(ids)), n)


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words that lie in a window of a document with a smaller id.

    Returns (id, text, n_words, n_removed) for each row. A removed word takes
    the white space after it along; a text that loses nothing is unchanged, and a
    null text is an empty one. Windows are judged on the texts as given, so the
    first document of any passage keeps it. Repeats within one document, or among
    rows with equal ids, stay. Ids are whole numbers, not null.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    run = (window + 1) // 2
    shards = shard_count(docs.sparkSession) | 1  # odd, so that ids with a common step still spread
    own = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("shard", F.pmod("id", F.lit(shards)).cast("int"))

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, words in word_chunks(batch.column(1)):
                text = words.text_of()
                at, hashes = run_hashes(words, run)
                _, place = _chosen_runs(hashes, at, text, window, run)
                place = np.unique(place)
                chosen = hashes[np.searchsorted(at, place)]
                yield pack(
                    shard_of(chosen, shards),
                    shards,
                    runs=chosen,
                    ids=ids[row + text[place]],
                    places=(place - words.first[text[place]]).astype(np.uint32),
                )

    def assign(table: pa.Table) -> pa.Table:
        """Keep runs that several documents have, with the passage that each belongs to."""
        hashes, ids, places = unpack(table["runs"], np.uint64), unpack(table["ids"], np.int64), unpack(table["places"], np.uint32)
        order = np.lexsort((places, ids, hashes))
        hashes, ids, places = hashes[order], ids[order], places[order]
        begin = runs(hashes)
        size = np.diff(np.append(begin, len(hashes)))
        shared = np.repeat(ids[begin] != ids[begin + size - 1], size)
        first = np.repeat(begin, size)[shared]
        passage = mix(mix(ids[first].view(np.uint64)) + places[first] // np.uint64(PASSAGE)) | np.uint64(1)  # 0 is none
        ids, places = ids[shared], places[shared]
        return pa.Table.from_batches([pack(np.mod(ids, shards), shards, ids=ids, places=places, passages=passage)])

    def send_stretches(texts: pa.Table, marks: pa.Table) -> pa.Table:
        """Cut each document of a bucket into the stretches that belong to one passage each."""
        ids, places, passages = unpack(marks["ids"], np.int64), unpack(marks["places"], np.uint32), unpack(marks["passages"], np.uint64)
        order = np.lexsort((places, ids))
        ids, places, passages = ids[order], places[order].astype(np.int64), passages[order]
        texts = texts.filter(pa.array(np.isin(texts["id"].to_numpy(), ids)))
        out = []
        names = texts["id"].to_numpy()
        for row, stop, words in word_chunks(texts["text"]):
            text = words.text_of()
            at, hashes = run_hashes(words, run)
            whole, place = _chosen_runs(hashes, at, text, window, run)
            passage = np.zeros(len(text), dtype=np.uint64)  # of the run that begins at each word
            mark, owner = _entries(ids, names[row:stop])
            inside = places[mark] < np.diff(words.first)[owner]
            passage[words.first[owner[inside]] + places[mark[inside]]] = passages[mark[inside]]
            mine = passage[place]
            new = np.ones(len(whole), dtype=bool)
            new[1:] = (mine[1:] != mine[:-1]) | (whole[1:] != whole[:-1] + 1)
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(whole)) - 1
            begin, end = begin[mine[begin] > 0], end[mine[begin] > 0]
            start, size = whole[begin], whole[end] + window - whole[begin]
            content = span_hashes(words.hashes, start, start + size)
            # The words of equal stretches go out once, with the smallest id.
            key = np.lexsort((names[row + text[start]], content, mine[begin]))
            start, size, content, passage_of = start[key], size[key], content[key], mine[begin][key]
            repeat = np.zeros(len(key), dtype=bool)
            repeat[1:] = (content[1:] == content[:-1]) & (passage_of[1:] == passage_of[:-1])
            sent = np.where(repeat, 0, size)
            flat = np.repeat(start - np.cumsum(sent) + sent, sent) + np.arange(sent.sum())
            heads = pack(shard_of(passage_of, shards), shards, passages=passage_of, content=content, ids=names[row + text[start]], places=(start - words.first[text[start]]).astype(np.uint32), sizes=size.astype(np.uint32), sent=sent.astype(np.uint32))
            bodies = pack(np.repeat(shard_of(passage_of, shards), sent), shards, words=words.hashes[flat])
            held = dict(zip(bodies.column(0).to_pylist(), bodies.column(1), strict=True))
            blocks = pa.array([held[s].as_py() if s in held else b"" for s in heads.column(0).to_pylist()], pa.binary())
            out.append(heads.append_column("words", blocks))
        return pa.Table.from_batches(out, schema=stretches)

    stretches = pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("passages", "content", "ids", "places", "sizes", "sent", "words"))])

    def match(table: pa.Table) -> pa.Table:
        """Spans of each document that an earlier one has, for all passages of a shard."""
        passages, content, words = (unpack(table[c], np.uint64) for c in ("passages", "content", "words"))
        places, sizes, sent = (unpack(table[c], np.uint32).astype(np.int64) for c in ("places", "sizes", "sent"))
        ids, offset = unpack(table["ids"], np.int64), np.cumsum(sent) - sent
        order = np.lexsort((ids, content, passages))
        passages, content, ids, places, sizes, sent, offset = (x[order] for x in (passages, content, ids, places, sizes, sent, offset))
        begin = np.union1d(runs(passages), runs(content))  # of each entry: stretches with equal words
        entry = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(ids))))
        later = ids != ids[begin][entry]
        copies = np.column_stack([ids, places, places + sizes])[later]
        body = np.zeros(len(begin), dtype=np.int64)  # a row that came with the words
        body[entry[sent > 0]] = np.flatnonzero(sent > 0)
        stop = begin + np.bincount(entry[~later], minlength=len(begin))

        spans: list[tuple[int, int, int]] = []
        sequence = np.lexsort((ids[begin], passages[begin]))
        edges = np.append(runs(passages[begin][sequence]), len(sequence))
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a < 2:
                continue  # all documents have the same words here
            automaton = SuffixAutomaton()
            waiting: list[list[int]] = []
            before = None
            for e in sequence[a:b].tolist():
                own = int(ids[begin[e]])
                if own != before:  # a document meets only those before it
                    for symbols in waiting:
                        automaton.add(symbols)
                    waiting, before = [], own
                waiting.append(words[offset[body[e]] : offset[body[e]] + sent[body[e]]].tolist())
                for low, high in covered(automaton.matches(waiting[-1]), window):
                    spans += [(own, int(places[r]) + low, int(places[r]) + high) for r in range(begin[e], stop[e])]
        every = np.concatenate([copies, np.array(spans, dtype=np.int64).reshape(-1, 3)])
        owner, low, high = (np.ascontiguousarray(x) for x in every.T)
        return pa.Table.from_batches([pack(np.mod(owner, shards), shards, ids=owner, begin=low, end=high)])

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        """The documents of a bucket without the words in their spans."""
        ids, begin, end = (unpack(marks[c], np.int64) for c in ("ids", "begin", "end"))
        order = np.argsort(ids, kind="stable")
        ids, begin, end = ids[order], begin[order], end[order]
        names, out = texts["id"].to_numpy(), []
        for row, stop, data, offsets in text_chunks(texts["text"]):
            words = find_words(data, offsets)
            size = np.diff(words.first)
            span, owner = _entries(ids, names[row:stop])
            depth = np.zeros(len(words.begin) + 1, dtype=np.int64)
            np.add.at(depth, words.first[owner] + np.minimum(begin[span], size[owner]), 1)
            np.add.at(depth, words.first[owner] + np.minimum(end[span], size[owner]), -1)
            gone = np.cumsum(depth)[:-1] > 0
            # A word's bytes reach to the next word of its text, or to the end of the text.
            until = np.minimum(np.append(words.begin[1:], len(data))[: len(gone)], np.repeat(offsets[1:], size))
            edge = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(edge, words.begin[gone], 1)
            np.add.at(edge, until[gone], -1)
            keep = np.cumsum(edge)[:-1] == 0
            places = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int64)
            text = pa.LargeStringArray.from_buffers(stop - row, pa.py_buffer(places), pa.py_buffer(data[keep]))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            out.append(pa.record_batch([pa.array(names[row:stop]), text.cast(pa.string()), pa.array(size), pa.array(removed)], schema=result))
        return pa.Table.from_batches(out, schema=result)

    result = pa.schema([(id_col, pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    shared = own.select("id", "text").mapInArrow(send_runs, "shard int, runs binary, ids binary, places binary")
    marks = shared.groupBy("shard").applyInArrow(assign, "shard int, ids binary, places binary, passages binary")
    by_bucket = own.groupBy("shard")
    sent = by_bucket.cogroup(marks.groupBy("shard")).applyInArrow(
        send_stretches, "shard int, passages binary, content binary, ids binary, places binary, sizes binary, sent binary, words binary"
    )
    spans = sent.groupBy("shard").applyInArrow(match, "shard int, ids binary, begin binary, end binary")
    return by_bucket.cogroup(spans.groupBy("shard")).applyInArrow(cut, f"`{id_col}` long, text string, n_words long, n_removed long")

