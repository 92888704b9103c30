"""An n-gram model as a weighted automaton with failure arcs, counted and applied on Spark.

States are the last two words, the last word, or nothing. A state has an arc for every word that follows it
in the training texts, however rarely; for all other words its failure arc leads to the next shorter state.
An arc adds the logarithm of its word's probability in that state, a failure arc the logarithm of the share
that the state leaves to the shorter one. Both follow from counts of words, pairs and triples alone.

No task holds the whole automaton. Texts are dealt to blocks. Each block sends every different n-gram of its
texts once to the part that counts it, gets back how often it occurs in all training texts, and so has the
arcs that its own texts take.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.text import mixed, slices, words

#: Bytes of text in a block, about. There are two to four times as many parts as blocks.
BLOCK_BYTES = 8 << 20
#: A state leaves to the next shorter one as much as if it had been followed so many times more.
LEFT = 40.0
#: Bits of the hash of a word or pair.
KEY_BITS = 56
_END = np.uint64(0xE4D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by the end token, and where each text begins."""
    tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for batch in slices(batches):
        found = words(batch.column("text"), lower=True)
        tokens.append(np.insert(found.hashes, found.first[1:], _END))
        sizes.append(np.diff(found.first) + 1)
    return np.concatenate(tokens), np.cumsum(np.concatenate(sizes))


class _Ngrams(NamedTuple):
    """The different n-grams of some texts: words and pairs as ascending hashes, and triples as the index of their
    first pair << 32 | half the hash of their last word. Index 0 of both stands for none.

    first: where each text begins; word, pair, triple: the index of what each token ends.
    """

    keys: np.ndarray
    triples: np.ndarray
    first: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    triple: np.ndarray


def _ngrams(texts: pa.Table) -> _Ngrams:
    tokens, first = _tokens(texts.to_batches())
    pairs = np.zeros_like(tokens)
    pairs[1:] = mixed(mixed(tokens[:-1] + _PAIR) + tokens[1:])
    pairs[first[:-1]] = 0
    keys, at = np.unique(np.concatenate([mixed(tokens), pairs]) >> np.uint64(64 - KEY_BITS), return_inverse=True)
    word, pair = at.reshape(2, -1)
    state = _before(pair, first)
    triples, triple = np.unique(np.where(state > 0, state << 32 | (tokens & np.uint64(0xFFFFFFFF)).astype(np.int64), 0), return_inverse=True)
    return _Ngrams(keys, triples, first, word, pair, triple)


def _before(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value of the token before each one, 0 where a text begins."""
    before = np.append(values[:1], values[:-1])
    before[first[:-1]] = 0
    return before


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their highest bytes first, then the next ones; these repeat and compress well."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64) for x in column]


def _count_block(bits: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """The n-grams of a block and how often each occurs in its training texts, by the first bits of their hashes.

    A triple goes where its first pair goes, so half a hash tells it from others there."""
    def run(key: tuple, texts: pa.Table) -> pa.Table:
        found = _ngrams(texts)
        learnt = np.repeat(texts["learn"].to_numpy(), np.diff(found.first))
        counts = np.bincount(np.concatenate([found.word, found.pair]), np.tile(learnt, 2), len(found.keys))
        triple_counts = np.bincount(found.triple, learnt, len(found.triples))
        counts[0] = triple_counts[0] = 0
        state = found.triples >> 32
        followers = np.bincount(state, minlength=len(found.keys))
        cuts = np.searchsorted(found.keys >> np.uint64(KEY_BITS - bits), np.arange(2**bits + 1, dtype=np.uint64))
        parts = np.flatnonzero(np.diff(cuts))
        own = [slice(cuts[k], cuts[k + 1]) for k in parts]
        cuts = np.searchsorted(state, cuts)
        triples = [slice(cuts[k], cuts[k + 1]) for k in parts]
        columns = [[_packed(values[x]) for x in pieces] for values, pieces in (
            (found.keys, own), (counts, own), (followers, own), (found.triples & 0xFFFFFFFF, triples), (triple_counts, triples))]
        return pa.table([pa.array([key[0].as_py()] * len(parts), pa.int32()), pa.array(parts, pa.int32()), *(pa.array(x, pa.binary()) for x in columns)],
                        ["block", "part", "keys", "counts", "followers", "words", "triple_counts"])
    return run


def _total(keys: np.ndarray, counts: pa.ChunkedArray) -> pa.Array:
    """Counts of equal keys, added up over all blocks, as each block listed the keys."""
    pieces = _unpacked(counts)
    at = np.unique(keys, return_inverse=True)[1]
    total = np.bincount(at, np.concatenate(pieces))[at]
    return pa.array([_packed(x) for x in np.split(total, np.cumsum([len(x) for x in pieces])[:-1])], pa.binary())


def _add_up(pieces: pa.Table) -> pa.Table:
    """Each block's n-grams of one part with their counts in all blocks."""
    keys, followers, ends = (np.concatenate(_unpacked(pieces[x])) for x in ("keys", "followers", "words"))
    triples = mixed(np.repeat(mixed(keys), followers.astype(np.int64)) + ends)
    return pa.table([pieces["block"], pieces["part"], _total(keys, pieces["counts"]), _total(triples, pieces["triple_counts"])],
                    ["block", "part", "counts", "triple_counts"])


def chances(single: np.ndarray, word: np.ndarray, pair: np.ndarray, triple: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each token in the state before it, from its probability by itself and the counts of the
    n-grams that it ends. An n-gram other than a text's last was followed as often as it occurs."""
    chance = single
    for state, arc in ((word, pair), (pair, triple)):
        chance = (arc + LEFT * chance) / (_before(state, first) + LEFT)
    return chance


def _walk(total: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of a block's texts, given the counts of its n-grams."""
    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        found, counts = _ngrams(texts), counts.sort_by("part")
        shorter, longest = (np.concatenate(_unpacked(counts[x])).astype(np.float64) for x in ("counts", "triple_counts"))
        word, pair, triple, first = shorter[found.word], shorter[found.pair], longest[found.triple], found.first
        single = (word + 0.5) / (total + 0.5 * (distinct + 1))
        both = np.log10(single), np.log10(chances(single, word, pair, triple, first))
        sums = [np.add.reduceat(x, first[:-1]) for x in ((word > 0).astype(np.int64), *both)]
        return pa.table([texts["doc_id"], pa.array(np.diff(first)), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=BLOCK_BYTES):
        keys, counts = np.unique(_tokens([batch])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])


def train(docs: DataFrame) -> tuple[int, int]:
    """How many tokens all texts have, and how many different ones."""
    found = docs.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()


def score_texts(docs: DataFrame, train_on: Column) -> DataFrame:
    """Score every text with a model of those rows for which ``train_on`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens whose word is in the training texts),
    ``train_tokens``, ``base_score`` (words by their counts alone) and ``score`` (the automaton), both as
    log10 of the text's probability. Each text ends in a token of its own; null texts are empty.
    """
    total, distinct = train(docs.filter(train_on))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select("doc_id", "text", F.coalesce(train_on, F.lit(False)).alias("learn"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))
    asked = texts.groupBy("block").applyInArrow(_count_block(blocks.bit_length() + 1), "block int, part int, keys binary, counts binary, followers binary, words binary, triple_counts binary")
    counts = asked.groupBy("part").applyInArrow(_add_up, "block int, part int, counts binary, triple_counts binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        _walk(total, distinct), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
