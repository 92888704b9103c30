"""Token ids of a corpus in files compressed by a Re-Pair grammar, readable from any position.

The files are Parquet. A row is a block of whole documents in ascending doc_id order: their ids and
lengths, the grammar's rules, and the sequence that remains once frequent pairs of symbols have been
replaced again and again. With the expansion length of every symbol, any stretch of tokens is found
and decoded without the rest of its block.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from changefold.llm.pieces import KnownPieces
from changefold.llm.text import _LOWER, _SPACE, slices

#: Symbols from here on are rules.
FIRST_RULE = 1 << 17
#: A rule takes the room of two symbols, and each use of it saves one.
LEAST_COUNT = 3

_BYTES = np.arange(256)
_ASCII_LETTER = ((_BYTES >= 97) & (_BYTES <= 122))
_ASCII_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_ASCII_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57)) & (_BYTES != 39)
_PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch


def _find_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces end at white space and between an ASCII letter and an ASCII mark other than an apostrophe."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data):
        letter, mark, space = _ASCII_LETTER[data], _ASCII_MARK[data], _SPACE[data]
        cut[1:-1] |= (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:]) | (space[:-1] != space[1:])
    edges = np.flatnonzero(cut)
    words = ~_SPACE[data[edges[:-1]]]
    return edges[:-1][words], edges[1:][words]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> KnownPieces:
    """For a tokenizer that ignores letter case and drops white space."""
    full, letters = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    full.encode_special_tokens = letters.encode_special_tokens = True
    letters.normalizer = None
    letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def learn(raw: list[bytes]) -> list[list[int]]:
        pieces = [x.decode() for x in raw]
        # One lower-case Latin word in composed form passes the normalizer and the splitter unchanged.
        plain = [_PLAIN(x) is not None for x in pieces]
        out: list[list[int]] = [[]] * len(pieces)
        for tokenizer, kind in ((letters, True), (full, False)):
            at = [k for k, x in enumerate(plain) if x is kind]
            for k, found in zip(at, tokenizer.encode_batch_fast([pieces[k] for k in at], add_special_tokens=False), strict=True):
                out[k] = found.ids
        return out

    return KnownPieces(_find_pieces, learn, _LOWER)


def _ordered(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each pair of symbols, ascending, and the places that go with it, ascending for each pair."""
    width = int(max(left.max(initial=0), right.max(initial=0))).bit_length()
    room = np.uint64(64 - 2 * width)
    pairs = (left << np.uint64(width)) | right
    if at[-1:].max(initial=0) >> int(room):
        order = np.argsort(pairs, kind="stable")
        return pairs[order], at[order]
    both = np.sort((pairs << room) | at.astype(np.uint64))  # far faster than sorting places by pair
    return both >> room, (both & np.uint64((1 << int(room)) - 1)).astype(np.int64)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rules (one pair of symbols each, from FIRST_RULE up) and the remaining sequence.

    Ends when no pair is left that pays for a rule. Many pairs are replaced at a time; where two overlap,
    the more frequent one is, and the other waits. Only pairs that were frequent before or touch a new
    symbol are looked at again.
    """
    symbols, rules, first = ids.astype(np.uint64), [np.zeros(0, np.uint64)], FIRST_RULE
    again = np.ones(len(symbols), bool)
    while len(at := np.flatnonzero(again[:-1])):
        left, right = symbols.take(at), symbols.take(at + 1)
        short = ((((left << np.uint64(32)) | right) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).view(np.int64)
        likely = np.flatnonzero((np.bincount(short) >= LEAST_COUNT).take(short))
        pairs, at = _ordered(left.take(likely), right.take(likely), at.take(likely))
        same = pairs[1:] == pairs[:-1]
        overlaps = np.flatnonzero(same & (at[1:] == at[:-1] + 1)) + 1
        if len(overlaps):  # in a run of one symbol every other pair counts
            run = np.maximum.accumulate(np.where(np.diff(overlaps, prepend=-1) > 1, np.arange(len(overlaps)), 0))
            extra = overlaps[(np.arange(len(overlaps)) - run) % 2 == 0]
            pairs, at = np.delete(pairs, extra), np.delete(at, extra)
            same = pairs[1:] == pairs[:-1]
        begins = np.flatnonzero(np.concatenate([[True], ~same])[: len(at)])
        counts = np.diff(np.append(begins, len(at)))
        often = counts >= LEAST_COUNT
        if not often.any():
            break
        at, counts = at[np.repeat(often, counts)], counts[often]
        rank = np.repeat((counts << 32) | np.arange(len(counts)), counts)
        ranks = np.zeros(len(symbols) + 2, np.int64)
        ranks[at + 1] = rank
        wins = (rank > ranks.take(at)) & (rank > ranks.take(at + 2))
        uses = np.add.reduceat(wins, np.cumsum(counts) - counts, dtype=np.int64)
        pays = uses >= LEAST_COUNT  # the most frequent pair of all always does
        again = np.zeros(len(symbols) + 1, bool)
        again[at] = again[at + 1] = True
        at, uses = at[wins & np.repeat(pays, counts)], uses[pays]
        one = at[np.cumsum(uses) - uses]
        rules.append((symbols[one] << np.uint64(32)) | symbols[one + 1])
        symbols[at] = np.repeat(np.arange(first, first + len(uses), dtype=np.uint64), uses)
        again[at - 1] = True  # for the first place this marks the spare last one
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        stays = np.flatnonzero(stays)
        # What follows a replaced pair now touches the new symbol, whose own place is marked above.
        symbols, again = symbols.take(stays), again.take(stays)
        first += len(uses)
    return np.concatenate(rules), symbols.astype(np.uint32)


class Block:
    """A compressed sequence of token ids."""

    def __init__(self, rules: bytes, symbols: bytes) -> None:
        pairs = np.frombuffer(rules, np.uint64)
        self.left, self.right = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(2**32 - 1)).astype(np.int64)
        self.symbols = np.frombuffer(symbols, np.uint32).astype(np.int64)
        self.lengths = np.ones(FIRST_RULE + len(pairs), np.int64)
        begin = 0
        while begin < len(pairs):  # a round's rules name symbols of earlier rounds only
            stop = begin + int(np.searchsorted(np.maximum.accumulate(np.maximum(self.left, self.right)[begin:]), FIRST_RULE + begin))
            own = slice(FIRST_RULE + begin, FIRST_RULE + stop)
            self.lengths[own] = self.lengths[self.left[begin:stop]] + self.lengths[self.right[begin:stop]]
            begin = stop
        self.ends = np.cumsum(self.lengths[self.symbols])

    def tokens(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, expanding only the symbols that cover them."""
        stop = int(self.ends[-1]) if stop is None and len(self.ends) else stop or 0
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        part = self.symbols[low : high + 1] if stop > start else self.symbols[:0]
        skipped = int(self.ends[low - 1]) if low else 0
        sizes = self.lengths[part]
        at, out = np.cumsum(sizes) - sizes, np.empty(int(sizes.sum()), np.uint32)
        while len(part):
            done = part < FIRST_RULE
            out[at[done]] = part[done]
            at, rule = at[~done], part[~done] - FIRST_RULE
            left = self.left[rule]
            at, part = np.concatenate([at, at + self.lengths[left]]), np.concatenate([left, self.right[rule]])
        return out[start - skipped : stop - skipped]


def _blocks(tokenizer_json: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_json), TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches)):
            ids, counts = encoder.encode(batch.column("text"))
            ids, counts = np.insert(ids, np.cumsum(counts), end), counts + 1
            rules, symbols = compress(ids)
            one = [pa.array([x], kind) for x, kind in ((part, pa.int32()), (number, pa.int32()), (int(counts.sum()), pa.int64()), (rules.tobytes(), pa.binary()), (symbols.tobytes(), pa.binary()))]
            ends = pa.array([0, batch.num_rows], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, x) for x in (batch.column("doc_id").cast(pa.int64()), pa.array(counts.astype(np.int64)))]
            yield pa.RecordBatch.from_arrays(one + lists, ["part", "block", "n_tokens", "rules", "symbols", "doc_ids", "lengths"])
    return run


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            get = lambda name: batch.column(name)[row]
            ids = Block(get("rules").as_py(), get("symbols").as_py()).tokens().tobytes()
            lengths = get("lengths").values.to_numpy()
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [get("doc_ids").values, pa.array(get("start").as_py() + ends - lengths), pa.array(lengths),
                 pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end: int = 1) -> None:
    """Encode whole texts and write them to a new folder in ascending doc_id order.

    tokenizer_json: the tokenizer's definition. Null texts are empty, and every document closes with
    the id ``end``. Rows without a doc_id come first; rows of one doc_id stay apart, in any order.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id")
    ordered.mapInArrow(_blocks(tokenizer_json, end), "part int, block int, n_tokens long, rules binary, symbols binary, "
                       "doc_ids array<long>, lengths array<long>").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers) of every document."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row for each written partition.
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    sizes = blocks.select("part", "block", "n_tokens").withColumn(
        "within", F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens"))
    starts = sizes.join(parts, "part").select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    return blocks.join(starts, ["part", "block"]).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")
