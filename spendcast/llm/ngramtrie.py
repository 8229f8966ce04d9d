"""Language-model scores from an n-gram trie in Elias-Fano levels.

The first level holds the hash and count of every word of the training texts.
Each further level holds, for every context of the level above, all words seen
after it: monotone pointers say where a context's successors
begin, and a successor is searched relative to its context. Its probability is
discounted and quantised to a byte, as is the weight with which a context falls
back on the shorter one. The trie is split by hash into files in the folder
that all executors share, and tasks map these into memory, so a task holds only
the pages it touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.eliasfano import Sequence, map_arrays, write_arrays
from spendcast.llm.packed import pack, shard_count, shard_of, unpack
from spendcast.llm.words import Words, word_chunks
from spendcast.session import ensure_checkpoint_dir, shared_dir

END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text among the hashes of words
DISCOUNT = 0.75
UNKNOWN = np.uint32(0xFFFFFFFF)  # stands for a word that the training texts don't have
CHUNK = 1 << 22
#: Contexts are numbered with 32 bits, so a level that others build on has no more nodes than this.
MOST_CONTEXTS = 2**32 - 1
#: Decimal places that a byte's 255 steps cover, for successors and for fallback weights.
SPAN = {"chance": 9.0, "fallback": 5.0}


def _to_byte(p: np.ndarray, kind: str) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-30)) * 255 / SPAN[kind]), 0, 255).astype(np.uint8)


def _from_byte(code: np.ndarray, kind: str) -> np.ndarray:
    return 10.0 ** (code.astype(float) * (-SPAN[kind] / 255))


class Trie:
    """The levels written so far. Nodes are numbered through all shards of a level; -1 is no node."""

    def __init__(self, levels: tuple[tuple[str, ...], ...], starts: tuple[tuple[int, ...], ...]):
        self.starts = [np.array(s) for s in starts]
        self.files = levels
        self.shards = len(levels[0])
        self.opened: dict[tuple[int, int], tuple] = {}

    def open(self, level: int, shard: int) -> tuple:
        """The arrays of a shard that has nodes; its file is opened when a text first needs it."""
        if (level, shard) not in self.opened:
            x = map_arrays(self.files[level][shard])
            words = (Sequence(x, "hash"), x["count"]) if level == 0 else None
            self.opened[level, shard] = words or (Sequence(x, "pointer"), Sequence(x, "next"), x["chance"], x["fallback"])
        return self.opened[level, shard]

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Node and count of each word; ``hashes`` in rising order."""
        node, count = np.full(len(hashes), -1), np.zeros(len(hashes), dtype=np.int64)
        edges = np.searchsorted(shard_of(hashes, self.shards), np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(edges)).tolist():
            if self.files[0][s]:
                part = slice(edges[s], edges[s + 1])
                known, times = self.open(0, s)
                at = known.find(hashes[part])
                count[part] = np.where(at >= 0, times[at], 0)
                node[part] = np.where(at >= 0, at + self.starts[0][s], -1)
        return node, count

    def follow(self, level: int, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rising contexts: the node of context and word, its discounted probability, and the context's fallback weight."""
        node, chance, fallback = np.full(len(context), -1), np.zeros(len(context)), np.ones(len(context))
        edges = np.searchsorted(context, self.starts[level])
        for s in np.flatnonzero(np.diff(edges)).tolist():
            if not self.files[level + 1][s]:
                continue
            pointer, following, chances, fallbacks = self.open(level + 1, s)
            part = np.arange(edges[s], edges[s + 1])
            own = context[part] - self.starts[level][s]
            code = fallbacks[own]
            fallback[part] = _from_byte(code, "fallback")
            asked = (code > 0) & (word[part] != UNKNOWN)  # a context with successors has a code above 0
            part, own = part[asked], own[asked]
            if not len(part):
                continue
            begin = pointer.get(own).astype(np.int64)
            before = np.where(begin > 0, following.get(np.maximum(begin - 1, 0)), np.uint64(0))
            at = following.find(before + word[part].astype(np.uint64) + np.uint64(1))
            hit = np.flatnonzero(at >= begin)
            hit = hit[at[hit] < pointer.get(own[hit] + 1).astype(np.int64)]  # else it is another context's
            node[part[hit]] = at[hit] + self.starts[level + 1][s]
            chance[part[hit]] = _from_byte(chances[at[hit]], "chance")
        return node, chance, fallback


@lru_cache(maxsize=2)
def _trie(levels: tuple[tuple[str, ...], ...], starts: tuple[tuple[int, ...], ...]) -> Trie:
    return Trie(levels, starts)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words with an end after each text, and the place of each text's first token."""
    texts = np.arange(len(words.first) - 1)
    return np.insert(words.hashes, words.first[1:], END), np.append(words.first[:-1] + texts, words.first[-1] + len(texts))


def _per_pair(function, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Call a function once for each distinct pair, in rising order, and spread its results."""
    key, back = np.unique((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64), return_inverse=True)
    return [x[back] for x in function((key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.int64))]


def _walk(trie: Trie, tokens: np.ndarray, first: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """Look every token up in all levels there are.

    Returns each token's word, its count, for each level the node of the
    n-gram that ends with the token, and for each further level its
    probability and its context's fallback weight.
    """
    distinct, back = np.unique(tokens, return_inverse=True)
    found, times = trie.find_words(distinct)
    word, count = found[back], times[back]
    nodes, steps = [word], []
    start = np.zeros(len(tokens), dtype=bool)
    start[first[:-1]] = True
    for level in range(min(order, len(trie.files)) - 1):
        context = np.concatenate([[-1], nodes[-1][:-1]]) if len(tokens) else nodes[-1]
        context[start] = -1
        node, chance, fallback = np.full(len(tokens), -1), np.zeros(len(tokens)), np.ones(len(tokens))
        at = np.flatnonzero(context >= 0)
        if len(at):
            after = np.where(nodes[0][at] >= 0, nodes[0][at], int(UNKNOWN))
            node[at], chance[at], fallback[at] = _per_pair(lambda c, w, level=level: trie.follow(level, c, w), context[at], after)
        nodes.append(node)
        steps.append((chance, fallback))
    return word, count, nodes, steps


def train(texts: DataFrame, order: int, text_col: str) -> tuple[tuple, tuple, int]:
    """Count and write the levels of a trie; returns its files, the first node of each shard, and the number of tokens.

    The driver only gets a file's name and size per shard. A file name belongs
    to one attempt of a task, so lost or repeated tasks do no harm.
    """
    shards = max(1, shard_count(texts.sparkSession) // 4)
    folder = f"{shared_dir(texts.sparkSession)}/ngrams/{uuid.uuid4().hex}"

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)]
        for batch in batches:
            for _, _, words in word_chunks(batch.column(0), lower=True, size=CHUNK):
                keys, counts = np.unique(_tokens(words)[0], return_counts=True)
                held = _summed(np.append(held[0], keys), np.append(held[1], counts))
                if len(held[0]) > 4_000_000:
                    yield pack(shard_of(held[0], shards), shards, keys=held[0], counts=held[1].astype(np.uint32))
                    held = [held[0][:0], held[1][:0]]
        yield pack(shard_of(held[0], shards), shards, keys=held[0], counts=held[1].astype(np.uint32))

    def write_words(table: pa.Table) -> pa.Table:
        keys, counts = _summed(unpack(table["keys"], np.uint64), unpack(table["counts"], np.uint32).astype(np.int64))
        uri = f"{folder}/{uuid.uuid4().hex}"
        write_arrays(uri, Sequence.build(keys, "hash") | {"count": counts.astype(np.uint32 if counts.max() < 2**32 else np.uint64)})
        return pa.table({"shard": [table["shard"][0].as_py()], "uri": [uri], "nodes": [len(keys)], "tokens": [int(counts.sum())]}, schema=written)

    written = pa.schema([("shard", pa.int32()), ("uri", pa.string()), ("nodes", pa.int64()), ("tokens", pa.int64())])
    result = "shard int, uri string, nodes long, tokens long"
    source = texts.select(text_col)
    blocks = source.mapInArrow(count_words, "shard int, keys binary, counts binary")
    files = blocks.groupBy("shard").applyInArrow(write_words, result).collect()
    tokens = sum(f.tokens for f in files)
    levels, starts = _listed(files, shards, (), ())
    for level in range(1, order):
        if starts[-1][-1] > MOST_CONTEXTS:
            raise ValueError(f"{starts[-1][-1]} different runs of {level} words are too many for a model of order {order}")
        deeper = _count_level(source, level, shards, levels, starts)
        files = deeper.groupBy("shard").applyInArrow(_level_writer(folder, level, starts, written), result).collect()
        levels, starts = _listed(files, shards, levels, starts)
    return levels, starts, tokens


def _listed(files: list, shards: int, levels: tuple, starts: tuple) -> tuple[tuple, tuple]:
    by_shard = {f.shard: f for f in files}
    sizes = [by_shard[s].nodes if s in by_shard else 0 for s in range(shards)]
    uris = tuple(by_shard[s].uri if s in by_shard else "" for s in range(shards))
    return (*levels, uris), (*starts, tuple(int(x) for x in np.cumsum([0, *sizes])))


def _summed(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in rising order with the sums of their counts."""
    if not len(keys):
        return [keys, counts]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return [keys[first], np.add.reduceat(counts[order], first)]


def _count_level(source: DataFrame, level: int, shards: int, levels: tuple, starts: tuple) -> DataFrame:
    """How often each word follows each context of ``level`` words."""

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(levels, starts)
        edges = trie.starts[level - 1]

        def send(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            shard = np.searchsorted(edges, (keys >> np.uint64(32)).astype(np.int64), side="right") - 1
            return pack(shard, shards, keys=(keys >> np.uint64(32)).astype(np.uint32), words=keys.astype(np.uint32), counts=np.minimum(counts, 2**32 - 1).astype(np.uint32))

        held = [np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)]
        for batch in batches:
            for _, _, words in word_chunks(batch.column(0), lower=True, size=CHUNK):
                tokens, first = _tokens(words)
                _, _, nodes, _ = _walk(trie, tokens, first, level)
                context = np.concatenate([[-1], nodes[-1][:-1]]) if len(tokens) else nodes[-1]
                context[first[:-1]] = -1
                at = np.flatnonzero(context >= 0)
                keys, counts = np.unique((context[at].astype(np.uint64) << np.uint64(32)) | nodes[0][at].astype(np.uint64), return_counts=True)
                held = _summed(np.append(held[0], keys), np.append(held[1], counts))
                if len(held[0]) > 4_000_000:
                    yield send(*held)
                    held = [held[0][:0], held[1][:0]]
        yield send(*held)

    return source.mapInArrow(job, "shard int, keys binary, words binary, counts binary")


def _level_writer(folder: str, level: int, starts: tuple, written: pa.Schema):
    def write(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        origin, size = starts[level - 1][shard], starts[level - 1][shard + 1] - starts[level - 1][shard]
        keys = ((unpack(table["keys"], np.uint32).astype(np.uint64) - np.uint64(origin)) << np.uint64(32)) | unpack(table["words"], np.uint32).astype(np.uint64)
        keys, counts = _summed(keys, unpack(table["counts"], np.uint32).astype(np.int64))
        context = (keys >> np.uint64(32)).astype(np.int64)
        total = np.bincount(context, weights=counts, minlength=size)
        word = keys.astype(np.uint32)
        chance = (counts - DISCOUNT) / total[context]
        code = _to_byte(chance, "chance")
        fallback = 1 - np.bincount(context, weights=_from_byte(code, "chance"), minlength=size)
        pointer = np.concatenate([[0], np.cumsum(np.bincount(context, minlength=size))])
        relative = word.astype(np.uint64) + np.uint64(1)
        last = np.flatnonzero(np.diff(pointer)) if len(word) else np.zeros(0, dtype=np.int64)
        heads = relative[pointer[last + 1] - 1]  # the largest successor of each context that has any
        relative += np.repeat(np.cumsum(heads) - heads, np.diff(pointer)[last]) if len(word) else np.uint64(0)
        weight = _to_byte(np.maximum(fallback, 1e-5), "fallback")
        weight[last] = np.maximum(weight[last], 1)
        uri = f"{folder}/{uuid.uuid4().hex}"
        arrays = Sequence.build(pointer.astype(np.uint64), "pointer") | Sequence.build(relative, "next")
        write_arrays(uri, arrays | {"chance": code, "fallback": weight})
        return pa.table({"shard": [shard], "uri": [uri], "nodes": [len(word)], "tokens": [int(counts.sum())]}, schema=written)

    return write


def score_texts(docs: DataFrame, training: DataFrame, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of every whole text under a model of the ``training`` texts.

    Tokens are words with A-Z lower-cased, then one end per text. Returns (id,
    n_tokens, n_known, train_tokens, base_score, score) for each row: n_known
    counts tokens that the training texts have, base_score is the sum over
    tokens under word frequencies with one added, and score that of the model. A
    null text counts as an empty one, which is only its end. Without training
    texts nothing is known and all probabilities are one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    levels, starts, total = train(training, order, text_col)
    norm = total + starts[0][-1] + 1

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(levels, starts)
        for batch in batches:
            for row, stop, words in word_chunks(batch.column(1), lower=True, size=CHUNK):
                tokens, first = _tokens(words)
                _, count, _, steps = _walk(trie, tokens, first, order)
                chance = base = (count + 1) / norm
                for own, fallback in steps:
                    chance = own + fallback * chance
                sums = [np.add.reduceat(x, first[:-1]) for x in (np.log10(base), np.log10(chance), (count > 0).astype(np.int64))]
                n = stop - row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(np.diff(first)), pa.array(sums[2]), pa.array(np.full(n, total)), pa.array(sums[0]), pa.array(sums[1])],
                    names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        job, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
