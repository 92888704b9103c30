"""Removal of long word sequences that occur more than once in a corpus.

A window is ``size`` consecutive words. Lengths double up to the size: windows repeated at one length
alone are looked at again at the next. Below the full size, each window is judged by the one of its
parts with the least hash; equal windows choose equal parts, so no repeat is lost while few parts are
compared. Only hashes and positions are shuffled; the texts are dealt out by id once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.tables import stored, with_row_id
from changefold.llm.text import Words, slices, windows, words

#: The first length is the size halved until it is at most this.
FIRST_LENGTH = 20


def doubling_lengths(size: int) -> list[int]:
    lengths = [size]
    while lengths[0] > FIRST_LENGTH:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _parts(found: Words, size: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the start of the part that stands for each, and all parts' hashes by start."""
    starts, _ = windows(found, size)
    at, hashes = windows(found, length)
    every = np.full(len(found.hashes) + size, np.iinfo(np.uint64).max, np.uint64)
    every[at] = hashes
    if length == size or not len(starts):
        return starts, starts, every
    among = np.lib.stride_tricks.sliding_window_view(every, size - length + 1)
    return starts, starts + among[starts].argmin(axis=1), every


def _marked(found: Words, marks: pa.Array) -> np.ndarray:
    """Whether each word is at a marked position of its text."""
    is_marked = np.zeros(len(found.hashes) + 1, bool)
    sizes = np.diff(found.first)
    for k, positions in enumerate(marks):
        if positions.is_valid:
            p = positions.values.to_numpy(zero_copy_only=False)
            is_marked[found.first[k] + p[p < sizes[k]]] = True
    return is_marked


def _emit(size: int, length: int, before: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            alive, chosen, hashes = _parts(found, size, length)
            if before is not None:
                _, earlier, _ = _parts(found, size, before)
                chosen = chosen[_marked(found, batch.column("marks"))[earlier]]
            chosen = np.unique(chosen)
            text = np.searchsorted(found.first, chosen, side="right") - 1
            ids = batch.column("row_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[chosen].view(np.int64)), pa.array(ids[text]), pa.array((chosen - found.first[text]).astype(np.int32))],
                ["hash", "row_id", "position"])
    return run


def _remove(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            starts = np.flatnonzero(_marked(found, batch.column("marks")))
            change = np.zeros(len(found.hashes) + size + 1, np.int32)
            change[starts] += 1
            change[starts + size] -= 1
            kept = np.cumsum(change)[: len(found.hashes)] == 0
            texts, removed = [], []
            for k, text in enumerate(batch.column("text").cast(pa.large_binary())):
                own, tokens = kept[found.first[k] : found.first[k + 1]], (text.as_py() or b"").split()
                texts.append(b" ".join(tokens if own.all() else compress(tokens, own)))
                removed.append(len(own) - int(own.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(np.diff(found.first).astype(np.int64)), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])
    return run


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Drop every word covered by a window of ``size`` words that also starts elsewhere in the corpus.

    Returns ``doc_id``, ``text`` (the kept words joined by one blank), ``n_words`` and ``n_removed``
    for each row. Null and empty texts have no words. Rows equal in doc_id and text are repeats of
    each other; rows of different text under one doc_id lose the positions repeated in either.
    """
    texts = with_row_id(docs).repartition("row_id")
    marks, before = None, None
    for length in doubling_lengths(size):
        source = with_row_id(docs) if marks is None else texts.join(marks, "row_id")
        # With all columns in every step, the texts are dealt out only once.
        found = source.mapInArrow(_emit(size, length, before), "hash long, row_id long, position int")
        repeated = found.groupBy("hash").count().filter("count > 1").select("hash")
        marks = found.join(repeated, "hash", "left_semi").groupBy("row_id").agg(F.collect_set("position").alias("marks"))
        if length < size:
            marks = stored(marks, "repeats")
        before = length
    return texts.join(marks, "row_id", "left").mapInArrow(
        _remove(size), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, n_removed long")
