"""Byte-level BPE encoding and decoding by replaying merges over many different pieces of text at once.

An inverted index leads from the rank of a merge to the positions in all pieces where it applies. The
least rank comes first and is applied at all its positions; only the neighbours of a merged pair get
new entries. Each task replays merges over the pieces its texts have in common, and a piece seen before
isn't replayed again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from changefold.llm.pieces import KnownPieces
from changefold.llm.tables import columns_of
from changefold.llm.text import _SPACE, slices

#: How texts are split into pieces, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text whose new pieces are replayed together.
BATCH_BYTES = 4 << 20

_NONE = np.iinfo(np.int32).max


def _find_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks end before a blank that follows other text: the pattern always splits there."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 3:
        space = _SPACE[data] | ((data >= 28) & (data < 32))
        # The last byte of a blank outside ASCII doesn't count as other text.
        wide = (data[1:] >= 0x80) & np.isin(data[:-1], [0xC2, 0x80, 0x81, 0x9A])
        space[1:] |= wide
        cut[1:-1] |= ~space[:-1] & _SPACE[data[1:]]
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


class BytePairs:
    """A vocabulary of byte strings by rank."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.bytes = np.array([self.ranks[bytes([k])] for k in range(256)], np.int64)
        pairs = {(self.ranks[x[:k]] << 32) | self.ranks[x[k:]]: rank for x, rank in self.ranks.items()
                 for k in range(1, len(x)) if x[:k] in self.ranks and x[k:] in self.ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.results = np.array([pairs[x] for x in self.pairs.tolist()], np.int32)
        self.known = KnownPieces(_find_chunks, self._learn)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of joined tokens, _NONE where there is no such token."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.results[at], _NONE)

    def replay(self, pieces: list[bytes]) -> list[list[int]]:
        """The tokens of each piece."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n, ends = len(data), np.cumsum([len(x) for x in pieces])
        tokens = np.append(self.bytes[data], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], before[ends - np.diff(ends, prepend=0)] = n, n  # n: there is no neighbour
        due = np.full(n + 1, _NONE, np.int32)  # rank of each token joined with the next
        inner = np.flatnonzero(after[:n] < n)
        due[inner] = self.merged(tokens[inner], tokens[inner + 1])
        order = np.argsort(due[:n], kind="stable")
        kinds, begins = np.unique(due[order], return_index=True)
        index = {rank: [at] for rank, at in zip(kinds.tolist(), np.split(order, begins[1:]), strict=True) if rank != _NONE}
        queue, out_of_order = list(index), []
        heapify(queue)
        while queue:
            rank = heappop(queue)
            at = np.concatenate(index.pop(rank))
            at = at[due[at] == rank]
            if not len(at):
                continue
            at = np.unique(at)
            if len(at) > 1 and (touching := after[at[:-1]] == at[1:]).any():
                # Of equal pairs that overlap in a row, every other one is merged.
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(True, ~touching), place, 0))
                at = at[(place - run) % 2 == 0]
            right = after[at]
            following = after[right]
            tokens[at], tokens[right], due[right] = rank, -1, _NONE
            after[at], before[following] = following, at
            touched = np.concatenate([at, before[at]])
            touched = touched[touched < n]
            following = after[touched]
            new = np.where(following < n, self.merged(tokens[touched], tokens[following]), _NONE)
            due[touched] = new
            some = new != _NONE
            touched, new = touched[some], new[some]
            if len(new):
                early = new <= rank  # due before other merges of this rank in the same piece
                if early.any():
                    out_of_order.append(touched[early])
                by = np.argsort(new, kind="stable")
                touched, new = touched[by], new[by]
                edges = [0, *(np.flatnonzero(new[1:] != new[:-1]) + 1).tolist(), len(new)]
                for low, high in zip(edges[:-1], edges[1:], strict=True):
                    key = int(new[low])
                    if key not in index:
                        index[key] = []
                        heappush(queue, key)
                    index[key].append(touched[low:high])
        left = tokens[:n] >= 0
        counts = np.append(0, np.cumsum(left))[np.append(0, ends)].tolist()
        flat = tokens[:n][left].tolist()
        out = [flat[a:b] for a, b in zip(counts[:-1], counts[1:], strict=True)]
        if out_of_order:
            for k in np.unique(np.searchsorted(ends, np.concatenate(out_of_order), side="right")).tolist():
                out[k] = self.alone(pieces[k])
        return out

    def alone(self, piece: bytes) -> list[int]:
        """The tokens of one piece, always merging the leftmost pair of the least rank."""
        tokens, n = [bytes([x]) for x in piece], len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_at = lambda at: self.ranks.get(tokens[at] + tokens[after[at]]) if at >= 0 and after[at] < n else None
        queue = [(rank, at) for at in range(n) if (rank := rank_at(at)) is not None]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            if not tokens[at] or rank_at(at) != rank:
                continue
            right = after[at]
            tokens[at], tokens[right], after[at] = tokens[at] + tokens[right], b"", after[right]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if (new := rank_at(left)) is not None:
                    heappush(queue, (new, left))
        return [self.ranks[x] for x in tokens if x]

    def _learn(self, chunks: list[bytes]) -> list[list[int]]:
        split = [self.split(x.decode()) for x in chunks]
        ids: dict[str, list[int]] = {x: [] for x in chain.from_iterable(split)}
        raw = {x: x.encode() for x in ids}
        ids.update((x, [self.ranks[y]]) for x, y in raw.items() if y in self.ranks)
        others = [x for x, found in ids.items() if not found]
        if others:
            ids.update(zip(others, self.replay([raw[x] for x in others]), strict=True))
        return [ids[x[0]] if len(x) == 1 else list(chain.from_iterable(map(ids.__getitem__, x))) for x in split]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        return self.known.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes, pattern: str) -> BytePairs:
    return BytePairs(ranks, pattern)


def _encode(ranks: bytes, pattern: str, at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks, pattern)
        for batch in slices(batches, size=BATCH_BYTES):
            ids, counts = vocabulary.encode(batch.column("text"))
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(batch.columns[:at] + [tokens] + batch.columns[at + 1 :], [*batch.schema.names[:at], "ids", *batch.schema.names[at + 1 :]])
    return run


def _decode(ranks: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks, SPLIT_PATTERN)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [vocabulary.decode(x.values.to_numpy()) if x.is_valid else None for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])
    return run


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Put ``ids`` (array of int) in the place of ``text``; all other columns stay.

    ranks: the content of a rank file, a line for each token in base 64 with its rank. Null and empty
    texts give an empty array. Special tokens in a text are ordinary text.
    """
    docs = docs.drop("ids")
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" if x.name != "text" else "ids array<int>" for x in docs.schema)
    return docs.mapInArrow(_encode(ranks, pattern, docs.columns.index("text")), schema)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give null."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decode(ranks), f"{columns_of(encoded)}, decoded binary")
