"""Groups of near-copies by HyperMinHash sketches, confirmed on full shingle sets.

A sketch has 256 buckets. Each keeps the least shingle hash that fell into it as a count of leading
zeros and ten mantissa bits, two bytes in all. Some buckets make a band, fewer for lower thresholds; texts
that share a band, directly or through others, meet in a block. There, texts whose sketches agree well
enough, corrected for chance collisions, are compared in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.blocks import Block, Keys, Search, linked_texts
from changefold.llm.text import mixed

BUCKETS = 256
#: Chance at most that a pair right at the threshold shares no band.
MISSED = 1e-4
MANTISSA_BITS = 10
#: Chance that two unrelated buckets agree: same leading zeros (1/3) and same mantissa.
CHANCE = 2.0**-MANTISSA_BITS / 3
#: Sketch estimates this many standard deviations below the threshold are still confirmed in full.
SLACK = 4.0
#: Where an empty bucket looks for a filled one: at random first, in the end at every other bucket.
_DRAWS = np.concatenate([np.random.default_rng(20260102).integers(0, BUCKETS, (64, BUCKETS)), (np.arange(BUCKETS) + np.arange(1, BUCKETS)[:, None]) % BUCKETS])


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of BUCKETS registers per text: leading zeros and mantissa of the least hash, 0 if none."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    slot = text * BUCKETS + (hashes >> np.uint64(56)).astype(np.int64)
    least = np.ones(len(slot), bool)
    least[1:] = slot[1:] != slot[:-1]
    fraction, exponent = np.frexp((hashes[least] & np.uint64(2**56 - 1)).astype(np.float64))
    mantissa = np.clip((fraction * 2 - 1) * 2**MANTISSA_BITS, 0, 2**MANTISSA_BITS - 1).astype(np.int64)
    out = np.zeros((len(first) - 1) * BUCKETS, np.uint16)
    out[slot[least]] = 1 + ((56 - np.minimum(exponent, 56)) << MANTISSA_BITS) + mantissa
    return out.reshape(-1, BUCKETS)


def band_rows(percent: int) -> int:
    """The most buckets a band can have so that hardly any pair of this similarity is missed."""
    fits = (rows for rows in range(8, 1, -1) if (1 - (percent / 100) ** rows) ** (BUCKETS // rows) <= MISSED)
    return next(fits, 1)


def bands(sketches: np.ndarray, rows: int) -> np.ndarray:
    """A hash for each band; an empty bucket counts as one drawn at random, the same in every sketch.

    So the buckets of a band stand for different shingles in short texts too.
    """
    full = sketches.copy()
    text, slot = np.nonzero(full == 0)
    for turn in _DRAWS:
        if not len(text):
            break
        drawn = sketches[text, turn[slot]]
        full[text, slot] = drawn
        text, slot = text[drawn == 0], slot[drawn == 0]
    full = full[:, : BUCKETS // rows * rows].astype(np.uint64).reshape(len(sketches), BUCKETS // rows, rows)
    weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed((full * weights).sum(axis=2, dtype=np.uint64) + mixed(np.arange(full.shape[1], dtype=np.uint64)))


def similarity(one: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of one sketch with each of many, and how many buckets it rests on."""
    used = np.maximum(((many > 0) | (one > 0)).sum(axis=1), 1)
    equal = ((many == one) & (one > 0)).sum(axis=1) / used
    return np.clip((equal - CHANCE) / (1 - CHANCE), 0, 1), used


def _band_keys(percent: int) -> Keys:
    def keys_of(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = bands(registers(hashes, first), band_rows(percent))
        return np.repeat(np.arange(len(keys)), keys.shape[1]), keys.ravel()
    return keys_of


def _compare(percent: int) -> Search:
    """Compare sketches, the likeliest partners first, and link what full sets confirm."""
    goal = percent / 100

    def search(block: Block) -> None:
        first = np.concatenate([[0], np.cumsum(block.sizes)])
        sketches = registers(np.concatenate(block.sets), first)
        for k in np.flatnonzero(block.asked).tolist():
            others = np.flatnonzero(block.open(k, np.arange(len(block.sets)), percent))
            if not len(others):
                continue
            found, used = similarity(sketches[k], sketches[others])
            # The buckets used are a sample, without repetition, of both texts' shingles.
            union = (block.sizes[k] + block.sizes[others]) / (1 + goal)
            left_out = np.maximum(union - used, 1) / np.maximum(union - 1, 1)
            likely = found >= goal - SLACK * np.sqrt(goal * (1 - goal) / used * left_out)
            for other in others[likely][np.argsort(-found[likely], kind="stable")].tolist():
                if block.group[k] == block.group[other]:
                    continue
                one, two = block.sets[k], block.sets[other]
                common = int((two[np.minimum(np.searchsorted(two, one), len(two) - 1)] == one).sum())
                if 100 * common >= percent * (len(one) + len(two) - common):
                    block.link(k, other)
    return search


def near_copies(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """Group rows whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns for each row ``doc_id``, ``text_id`` (a hash of the text), ``n_shingles``, ``component_id`` (the least
    doc_id that links lead to, null if no row there has one) and ``kept`` (whether the row stays for its group).
    Null and empty texts link with nothing and stay. Different texts under one doc_id are told apart.
    """
    return linked_texts(docs, shingle, _band_keys(percent), _compare(percent)).withColumnRenamed("is_first", "kept")


def drop_near_copies(docs: DataFrame, percent: int = 85, shingle: int = 5) -> DataFrame:
    """One row of each group of near-copies, with all its columns; texts that link with nothing all stay.

    Of rows equal in doc_id and text one stays, unless they have no words.
    """
    gone = near_copies(docs, percent, shingle).filter(~F.col("kept")).select("doc_id", "text_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_id"),
                       F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("has_words")).alias("rows")
    gone = gone.alias("gone")
    same = F.col("rows.doc_id").eqNullSafe(F.col("gone.doc_id")) & (F.col("rows.text_id") == F.col("gone.text_id"))
    kept = rows.filter("has_words").join(gone, same, "left_anti").dropDuplicates(["doc_id", "text_id"])
    return kept.unionByName(rows.filter("not has_words")).select("row.*")
