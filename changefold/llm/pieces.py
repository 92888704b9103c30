"""Token ids of texts by way of their pieces, each different piece encoded once.

Where a tokenizer never joins characters across certain places, a text's ids are those of the pieces
between them. Pieces are told apart by hash; a worker remembers the ids of those it has met.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from changefold.llm.text import _BYTE_VALUES, slices, stretches, utf8

#: Different pieces a worker remembers before it starts afresh.
KNOWN_PIECES = 1_000_000


class KnownPieces:
    """find: from the bytes and text offsets to starts and ends of pieces; learn: ids of new pieces."""

    def __init__(self, find: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], learn: Callable[[list[bytes]], list[list[int]]],
                 fold: np.ndarray | None = None) -> None:
        self.find, self.learn, self.fold = find, learn, fold
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _add(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        found = self.learn(pieces)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begins, self.sizes = (np.insert(x, at, y) for x, y in ((self.keys, keys), (self.begins, begins), (self.sizes, sizes)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.keys) > KNOWN_PIECES:
            self._forget()
        parts, new = [], {}
        for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            data, offsets = utf8(batch.column("text"))
            data = data if self.fold is None else self.fold[data]
            starts, ends = self.find(data, offsets)
            keys, sample, which = np.unique(stretches(_BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True)
            raw, unknown = data.tobytes(), np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
            new.update((key, raw[starts[k] : ends[k]]) for key, k in zip(keys[unknown].tolist(), sample[unknown].tolist(), strict=True))
            parts.append((keys, which.astype(np.int32), np.searchsorted(starts, offsets)))
        keys = sorted(new)
        self._add(np.array(keys, np.uint64), [new[k] for k in keys])
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for keys, which, first in parts:
            at = np.searchsorted(self.keys, keys)[which]
            sizes, begins = self.sizes[at], self.begins[at]
            totals = np.concatenate([[0], np.cumsum(sizes)])
            ids.append(self.ids[np.repeat(begins - totals[:-1], sizes) + np.arange(totals[-1])])
            counts.append(np.diff(totals[first]))
        return np.concatenate(ids), np.concatenate(counts)
