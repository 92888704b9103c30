"""Ranked lexical search of many items at once, with a tree of items and a tree of documents.

A document's coordinates are what each term would add to a score. A node of the document tree holds the
greatest coordinates of its documents, a node of the item tree all terms of its items. Their product bounds
the score of every pair below, so whole batches are passed over once it is under the weakest of the scores
that the node's items already have. Nothing that belongs into a result is lost.

Each task keeps the best documents of its own rows; only these are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold.llm.text import slices, words

#: Bytes other than ASCII letters, digits and parts of further characters separate terms.
_BETWEEN = np.array([k < 0x80 and not chr(k).isalnum() for k in range(256)])
#: Text of items that one pass over the documents looks for; more items take more passes.
BYTES_PER_PASS = 1 << 20
#: Coordinates worked on at once, and children of a node.
CELLS, FAN = 1 << 22, 16
#: Parts in which the tasks' best documents of one item are compared first.
PARTS = 32


class Items:
    """Items by their different terms, in an order that brings those with common terms together."""

    def __init__(self, ids: list[int | None], texts: list[str | None]) -> None:
        found = words(pa.array(texts, pa.string()), lower=True, between=_BETWEEN)
        own = [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.vocabulary, uses = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]), return_counts=True)
        terms = [np.searchsorted(self.vocabulary, x) for x in own]
        order = sorted(range(len(ids)), key=lambda k: sorted(zip(uses[terms[k]].tolist(), terms[k].tolist(), strict=True)))
        self.ids = [ids[k] for k in order]
        self.levels = [[terms[k] for k in order]]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([np.unique(np.concatenate(below[k : k + FAN])) for k in range(0, len(below), FAN)])

    def frequencies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences for each known term of a text, and each text's number of terms."""
        found = words(texts, lower=True, between=_BETWEEN)
        term = np.searchsorted(self.vocabulary, found.hashes)
        known = np.flatnonzero(np.append(self.vocabulary, 0)[term] == found.hashes) if len(self.vocabulary) else np.zeros(0, np.int64)
        text = np.searchsorted(found.first, known, side="right") - 1
        cells, counts = np.unique(text * len(self.vocabulary) + term[known], return_counts=True)
        return *np.divmod(cells, max(len(self.vocabulary), 1)), counts, np.diff(found.first)


class Best:
    """The best documents found so far for each item: highest score first, then least id."""

    def __init__(self, items: Items, weights: np.ndarray, documents: int, terms: int, limit: int) -> None:
        self.items, self.weights, self.documents, self.terms, self.limit = items, weights, documents, terms, limit
        self.scores = [np.zeros(0, np.int64) for _ in items.ids]
        self.found = [np.zeros(0, np.int64) for _ in items.ids]
        self.weakest = np.ones(len(items.ids), np.int64)

    def add(self, texts: pa.Array, ids: np.ndarray) -> None:
        """Look through so many more documents."""
        text, term, counts, sizes = self.items.frequencies(texts)
        length = 10 + 90 * sizes[text] * self.documents // max(self.terms, 1)
        added = self.weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * length))
        heaviest = np.zeros(len(ids), np.int64)
        heaviest[text[np.argsort(added, kind="stable")]] = term[np.argsort(added, kind="stable")]
        order = np.argsort(heaviest, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        width = max(1, CELLS // max(len(self.items.vocabulary), 1))
        for start in range(0, len(ids), width):
            here = (place[text] >= start) & (place[text] < start + width)
            coordinates = np.zeros((len(self.items.vocabulary), min(width, len(ids) - start)), np.int64)
            coordinates[term[here], place[text[here]] - start] = added[here]
            self._search(coordinates, ids[order[start : start + width]])

    def _search(self, coordinates: np.ndarray, ids: np.ndarray) -> None:
        levels = [coordinates]
        while levels[-1].shape[1] > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], FAN), axis=1))
        todo = [(len(self.items.levels) - 1, 0, len(levels) - 1, np.zeros(1, np.int64))] if self.items.ids else []
        while todo:
            item_level, item, level, nodes = todo.pop()
            bounds = levels[level][self.items.levels[item_level][item][:, None], nodes].sum(axis=0)
            below = FAN**item_level
            open_ = bounds >= self.weakest[item * below : (item + 1) * below].min()
            nodes = nodes[open_]
            if not len(nodes):
                continue
            if not item_level and not level:
                self._keep(item, bounds[open_], ids[nodes])
                continue
            if level:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                nodes = nodes[nodes < levels[level - 1].shape[1]]
            children = range(item * FAN, min((item + 1) * FAN, len(self.items.levels[item_level - 1]))) if item_level else [item]
            todo += [(max(item_level - 1, 0), child, max(level - 1, 0), nodes) for child in children]

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.found[item], ids])
        first = np.lexsort((ids, -scores))[: self.limit]
        self.scores[item], self.found[item] = scores[first], ids[first]
        if len(first) == self.limit:
            self.weakest[item] = scores[first[-1]]

    def rows(self) -> pa.RecordBatch:
        sizes = [len(x) for x in self.scores]
        join: Callable[[list[np.ndarray]], np.ndarray] = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        ids = join(self.found)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(ids, mask=ids == _NO_ID), pa.array(join(self.scores))], ["item", "doc_id", "score"])


_NO_ID = np.iinfo(np.int64).max


def _passes(items: DataFrame) -> Iterator[Items]:
    """All different items, so much text at a time."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / BYTES_PER_PASS))
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows])


def _totals(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many texts each term occurs; after the terms, the number of texts with a term and of all terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.vocabulary) + 2, np.int64)
        for batch in slices(batches):
            _, term, _, sizes = items.frequencies(batch.column("text"))
            total[:-2] += np.bincount(term, minlength=len(total) - 2)
            total[-2:] += (sizes > 0).sum(), sizes.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])
    return run


def _search(items: Items, totals: np.ndarray, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    documents, terms = totals[-2:].tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in totals[:-2].tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(items, weights, documents, terms, limit)
        for batch in slices(batches):
            best.add(batch.column("text"), batch.column("doc_id").fill_null(_NO_ID).to_numpy())
        yield best.rows()
    return run


def best_documents(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the documents that match each item best.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. Rare terms count more,
    repeated terms less and less, and terms of long documents less. Equal scores rank by ascending doc_id,
    a null one last. Documents without a term in common are never ranked, so items may have fewer rows or
    none. Null texts have no terms. Repeated documents each take a rank; items equal in id and text are one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for some in _passes(items):
        totals = np.zeros(len(some.vocabulary) + 2, np.int64)
        for place, n in rows.select("text").mapInArrow(_totals(some), "place long, n long").groupBy("place").agg(F.sum("n")).collect():
            totals[place] = n
        found = rows.mapInArrow(_search(some, totals, limit), "item long, doc_id long, score long")
        for group in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))], ["item"]):
            first = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            found = found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= limit)
        ids = F.element_at(F.lit(some.ids).cast("array<long>"), (F.col("item") + 1).cast("int"))
        found = found.select(ids.alias("item_id"), "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out
