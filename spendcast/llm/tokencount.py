"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

A text is cut into pieces that merges never cross. Within a piece, dynamic
programming finds for each prefix its last token: the one token that ends
there and is a valid neighbour of the last token of what comes before it. The
prefix then has one token more than that. So one pass answers how many tokens
a text has, and where it must be cut to fit a budget, without encoding again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Counts kept per Python worker; when full, they are found anew.
CACHE_ENTRIES = 800_000


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class _Counts(dict):
    """Token count of each piece seen, found when first asked for."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[piece] = n = self.counter.piece_counts(piece.encode("utf-8", "surrogatepass"))[-1]
        return n


class PrefixCounter:
    """Counts tokens of prefixes as the vocabulary file at ``path`` encodes them, without added special tokens.

    Strings of special tokens inside a text count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre = spec["pre_tokenizer"] or {}
        plain = pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space")
        if spec["model"].get("type", "BPE") != "BPE" or not plain or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        symbols = _byte_of_symbol()
        def read(token: str) -> bytes:
            return bytes(symbols[c] for c in token)

        special = {t["content"] for t in spec["added_tokens"]}
        self.vocabulary = frozenset(read(t) for t in spec["model"]["vocab"] if t not in special)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(read(a), read(b)): i for i, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, self.vocabulary))
        longest_first = sorted(special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if special else None
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.counts = _Counts(self)

    def merge(self, text: bytes) -> list[bytes]:
        """The tokens of a short byte string, by applying merges in the order of their ranks."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranked = [self.ranks.get(p, len(self.ranks)) for p in zip(parts, parts[1:], strict=False)]
            best = min(ranked)
            if best == len(self.ranks):
                break
            i = ranked.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether the two tokens stay as they are side by side."""
        key = (before, token)
        known = self.neighbours.get(key)
        if known is None:
            if len(self.neighbours) >= CACHE_ENTRIES:
                self.neighbours.clear()
            known = self.merge(before + token) == ([before, token] if before else [token])
            self.neighbours[key] = known
        return known

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token counts of ``piece[:0]``, ``piece[:1]``, ... of one piece."""
        counts, last = [0], [b""]
        vocabulary, longest, known = self.vocabulary, self.longest, self.neighbours
        for end in range(1, len(piece) + 1):
            for begin in range(max(0, end - longest), end):
                token = piece[begin:end]
                if token in vocabulary:
                    fits = known.get((last[begin], token))
                    if fits or fits is None and self._fits(last[begin], token):
                        counts.append(counts[begin] + 1)
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")
        return counts

    def _parts(self, text: str) -> list[str]:
        """The pieces of a text, special tokens among them as pieces of their own."""
        if self.special is None or not self.special.search(text):
            return PIECE.findall(text)
        parts, at = [], 0
        for found in self.special.finditer(text):
            parts += [*PIECE.findall(text[at : found.start()]), found.group()]
            self.counts[found.group()] = 1
            at = found.end()
        return parts + PIECE.findall(text[at:])

    def count(self, text: str) -> int:
        """Number of tokens of the whole text."""
        return sum(map(self.counts.__getitem__, self._parts(text)))

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the whole text, and characters of its longest prefix of at most ``budget`` tokens."""
        parts = self._parts(text)
        sums = list(accumulate(map(self.counts.__getitem__, parts), initial=0))
        if sums[-1] <= budget:
            return sums[-1], len(text)
        full = int(np.searchsorted(sums, budget, side="right")) - 1
        chars, over = sum(map(len, parts[:full])), parts[full]
        if self.special is None or not self.special.fullmatch(over):
            within = self.piece_counts(over.encode("utf-8", "surrogatepass"))
            ends = accumulate(len(c.encode("utf-8", "surrogatepass")) for c in over)
            chars += max((i for i, e in enumerate(ends, 1) if sums[full] + within[e] <= budget), default=0)
        return sums[-1], chars


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per vocabulary and Python worker."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every whole text, and where it must be cut to fit ``limit`` tokens.

    Returns (id, n_bytes, n_tokens, over_limit, limit_chars) for each row, the
    last being the characters of the longest prefix within the limit. A null
    text counts as an empty one: no bytes, no tokens. ``vocabulary`` is the
    path of a tokenizer file that every executor has.
    """

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(vocabulary)
        for batch in batches:
            rows = [counter.measure(t.as_py() or "", limit) for t in batch.column(1)]
            tokens, chars = (np.array(x, dtype=np.int64) for x in (zip(*rows, strict=True) if rows else ((), ())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens), pa.array(tokens > limit), pa.array(chars)],
                names=[id_col, "n_bytes", "n_tokens", "over_limit", "limit_chars"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    size = f"coalesce(cast(octet_length(`{text_col}`) as bigint), 0L) as n_bytes"
    return docs.selectExpr(f"`{id_col}`", f"`{text_col}`", size).mapInArrow(
        job, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean, limit_chars long"
    )
