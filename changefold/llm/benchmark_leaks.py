"""Benchmark items that turn up in documents.

Windows as long as an item are taken where a document shares a word shingle with it; a window without
any can't be similar. Their SimHash fingerprints are looked up in an index of the items' fingerprints:
cut into one block more than the radius has bits, two fingerprints within the radius agree in a block.
What is found is confirmed by the exact similarity of weighted shingle sets.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.tables import columns_of
from changefold.llm.text import mixed, slices, windows, words

SHINGLE = 5
#: Bits of a fingerprint, and the distance at which texts of similarity 0.8 practically always are.
BITS, RADIUS = 64, 20
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 20_000


class Items:
    """Items by their shingles and fingerprints. Items of fewer words than a shingle are too short to tell."""

    def __init__(self, ids: list[int | None], texts: list[str | None]) -> None:
        found = words(pa.array(texts, pa.string()), lower=True)
        starts, hashes = windows(found, SHINGLE)
        owner = np.searchsorted(found.first, starts, side="right") - 1
        self.ids, self.sizes = ids, np.diff(found.first)
        self.sets = [set(hashes[owner == k].tolist()) for k in range(len(ids))]
        seen = Counter(x for own in self.sets for x in own)
        self.weights = {x: 1 + math.log(len(ids) / n) for x, n in seen.items()}
        self.other = 1 + math.log(max(len(ids), 1))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.offset = hashes[order], owner[order], (starts - found.first[owner])[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[hashes & np.uint64(len(self.filter) - 1)] = True
        self.prints = np.array([self.fingerprint(own) for own in self.sets], np.uint64)
        self.blocks = np.array_split(np.arange(BITS, dtype=np.uint64), RADIUS + 1)
        self.index: list[dict[int, list[int]]] = []
        for values in self.block_values(self.prints):
            self.index.append({})
            for k, value in enumerate(values.tolist()):
                if self.sets[k]:
                    self.index[-1].setdefault(value, []).append(k)

    def fingerprint(self, shingles: set[int]) -> int:
        if not shingles:
            return 0
        weights = np.array([self.weights.get(x, self.other) for x in shingles])
        bits = (mixed(np.array(list(shingles), np.uint64))[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
        return int(((weights @ (bits * 2.0 - 1) > 0).astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum(dtype=np.uint64))

    def block_values(self, prints: np.ndarray) -> list[np.ndarray]:
        return [(prints >> block[0]) & np.uint64((1 << len(block)) - 1) for block in self.blocks]

    def within_radius(self, fingerprint: int) -> list[int]:
        """Items whose fingerprints differ in RADIUS bits at most."""
        values = self.block_values(np.array([fingerprint], np.uint64))
        near = {k for value, index in zip(values, self.index, strict=True) for k in index.get(int(value[0]), ())}
        return [k for k in sorted(near) if (int(self.prints[k]) ^ fingerprint).bit_count() <= RADIUS]

    def similarity(self, one: set[int], two: set[int]) -> float:
        total = lambda shingles: sum(self.weights.get(x, self.other) for x in shingles)
        return total(one & two) / (total(one | two) or 1)

    def matches(self, texts: pa.Array, least: float) -> list[tuple[int, int, int, float]]:
        """Text, item, first word and similarity of the best window of each item found in a text."""
        found = words(texts, lower=True)
        starts, hashes = windows(found, SHINGLE)
        some = self.filter[hashes & np.uint64(len(self.filter) - 1)]
        starts, shared = starts[some], hashes[some]
        low, high = np.searchsorted(self.hashes, shared), np.searchsorted(self.hashes, shared, side="right")
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        text = np.repeat(np.searchsorted(found.first, starts, side="right") - 1, counts)
        size = np.minimum(self.sizes[self.owner[at]], np.diff(found.first)[text])
        begin = np.clip(np.repeat(starts, counts) - self.offset[at], found.first[text], found.first[text + 1] - size)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        place = np.full(len(found.hashes) + 1, -1)
        place[windows(found, SHINGLE)[0]] = np.arange(len(hashes))
        for k, first, length in np.unique(np.stack([text, begin, size], axis=1), axis=0).tolist() if len(at) else ():
            window = set(hashes[place[first : first + length - SHINGLE + 1]].tolist())
            for item in self.within_radius(self.fingerprint(window)):
                likeness = self.similarity(window, self.sets[item])
                if likeness >= least and (likeness, -first) > best.get((k, item), (0.0, 0)):
                    best[k, item] = likeness, -first
        return [(k, item, -first - int(found.first[k]), likeness) for (k, item), (likeness, first) in sorted(best.items())]


def _passes(items: DataFrame) -> Iterator[Items]:
    """All items, so many at a time."""
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).select("item_id", "text").orderBy("item_id", "text").collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows])


def _find(items: Items, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = items.matches(batch.column("text"), least)
            text, item, first, likeness = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array([items.ids[k] for k in item], pa.int64()),
                 pa.array(first, pa.int64()), pa.array(likeness, pa.float64())], ["doc_id", "item_id", "first_word", "similarity"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``similarity`` for each item that a document contains.

    items: ``item_id`` and ``text``. Documents without a match have no row; null texts match nothing.
    Repeated documents and items are each reported.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, first_word long, similarity double"
    out = None
    for some in _passes(items):
        found = docs.select("doc_id", "text").mapInArrow(_find(some, least), schema)
        out = found if out is None else out.unionByName(found)
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents, all columns kept, that contain none of the items."""
    for some in _passes(items):
        def run(batches: Iterator[pa.RecordBatch], some: Items = some) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[k for k, *_ in some.matches(batch.column("text"), least)]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(run, columns_of(docs))
    return docs
