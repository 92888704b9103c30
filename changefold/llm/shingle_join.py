"""Texts joined by the Jaccard similarity of their word n-grams, with a T-occurrence search.

Similar texts share most shingles, so a text's partners occur in at least T of the inverted lists of its
shingles. The search merges the short lists with a heap and looks the texts found there up in the long
lists by binary probes (DivideSkip); it is exact.

It runs in many small blocks. Shingle sets of a size are cut by hash into one part more than two similar
sets have different shingles, so that such sets agree in a whole part; sets that do meet in a block.
"""

from __future__ import annotations

from heapq import merge

import numpy as np
from pyspark.sql import DataFrame

from changefold.llm.blocks import Block, Keys, Search, linked_texts
from changefold.llm.text import mixed

#: Sets are cut alike up to this ratio of sizes.
STEP = 1.25
#: Least occurrences in the short lists that make a candidate.
NEEDED = 2
#: How often a set with an empty part is cut anew.
DEPTH = 4
#: Sets in a block that is searched as a whole, piece by piece.
WHOLE = 10_000
#: Long lists probed between two looks at which candidates can still reach the overlap.
PROBES = 16


def part_keys(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set and key for every part of every set. Similar sets of different shingles have a key in common."""
    sizes = np.diff(first)
    level = lambda size: np.floor(np.log(np.maximum(size, 1)) / np.log(STEP) + 1e-9).astype(np.int64)
    smallest = -(-sizes * percent // 100)
    own, lower = level(sizes), level(smallest)
    # A partner is cut like the smaller of the two, whose level is one of those from lower to own.
    owner = np.concatenate([np.flatnonzero((sizes > 0) & (own - k >= lower)) for k in range(int((own - lower).max(initial=0)) + 1)])
    levels = own[owner] - np.concatenate([np.full(((sizes > 0) & (own - k >= lower)).sum(), k) for k in range(int((own - lower).max(initial=0)) + 1)])
    # Two sets, the smaller of size n, have at most n * (1 - s) / s shingles that are not in both.
    parts = np.ceil(STEP ** (levels + 1) + 1e-6).astype(np.int64) * (100 - percent) // percent + 1
    salt = mixed(levels.astype(np.uint64))
    sets, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for depth in range(DEPTH + 1):
        begin = np.cumsum(parts) - parts
        counts = sizes[owner]
        at = np.repeat(first[owner] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        which = np.repeat(np.arange(len(owner)), counts)
        spread = mixed(hashes[at] ^ salt[which])
        place = begin[which] + (spread % parts[which].astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(parts.sum(), np.uint64), np.zeros(parts.sum(), bool)
        np.add.at(sums, place, mixed(spread))
        filled[place] = True
        entry = np.repeat(np.arange(len(owner)), parts)
        names = mixed(salt[entry] + np.arange(len(entry)).astype(np.uint64) - begin[entry].astype(np.uint64))
        given = filled | (depth == DEPTH)
        sets.append(owner[entry[given]])
        keys.append(mixed(sums[given] ^ names[given]))
        # An empty part says little; sets that agree in it are cut anew in a way of its own.
        entry, salt = entry[~given], names[~given]
        owner, parts = owner[entry], parts[entry]
    return np.concatenate(sets), np.concatenate(keys)


def _part_keys(percent: int) -> Keys:
    return lambda hashes, first: part_keys(hashes, first, percent)


def _divide_skip(percent: int) -> Search:
    def search(block: Block) -> None:
        n, sizes = len(block.sets), block.sizes
        everyone = np.arange(n)
        shingles, inverse = np.unique(np.concatenate(block.sets), return_inverse=True)
        own = np.split(inverse, np.cumsum(sizes)[:-1])
        postings = np.sort(inverse * n + np.repeat(np.arange(n), sizes))
        begins = np.searchsorted(postings, np.arange(len(shingles) + 1) * n)
        lengths = np.diff(begins)
        for k in np.flatnonzero(block.asked).tolist():
            least = -(-int(sizes[k]) * percent // 100)
            lists = own[k][np.argsort(lengths[own[k]], kind="stable")]
            aside = max(least - NEEDED, 0)
            short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
            # Texts already in one group need no further link, and the search of one of a pair finds the other.
            left = block.open(k, everyone, percent) & (~block.asked | (everyone > k))
            members = (postings[begins[x] : begins[x + 1]] - x * n for x in short[lengths[short] > 1].tolist())
            found, counts = np.unique(np.fromiter(merge(*(x[left[x]].tolist() for x in members)), np.int64), return_counts=True)
            found, counts = found[counts >= least - aside], counts[counts >= least - aside]
            # 100 * common >= percent * union, solved for what both have in common.
            overlap = -(-percent * (sizes[found] + sizes[k]) // (100 + percent))
            for start in range(0, len(long), PROBES):
                if not len(found):
                    break
                codes = long[start : start + PROBES, None] * n + found
                at = np.minimum(np.searchsorted(postings, codes), len(postings) - 1)
                counts = counts + (postings[at] == codes).sum(axis=0)
                possible = counts + max(len(long) - start - PROBES, 0) >= overlap
                found, counts, overlap = found[possible], counts[possible], overlap[possible]
            for other in found[counts >= overlap].tolist():
                block.link(k, other)
    return search


def similar_texts(docs: DataFrame, percent: int = 90, shingle: int = 3) -> DataFrame:
    """Group rows linked by a Jaccard similarity of at least ``percent`` / 100 of their word-shingle sets.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least doc_id that links lead to, for each
    row; other columns are not looked at. Letters A-Z count as a-z. A text of fewer words than a shingle has its
    whole sequence as one. Null and empty texts link with nothing. Rows without a doc_id link like others, and
    have a null component_id if no row of their group has one.
    """
    return linked_texts(docs, shingle, _part_keys(percent), _divide_skip(percent), WHOLE).select("doc_id", "n_shingles", "component_id")
