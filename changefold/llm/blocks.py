"""Groups of texts linked by the similarity of their word shingles, found block by block.

Keys deal the texts to blocks: texts that share a key, directly or through others, are in one block. Each
text's full set of shingles then goes to its block once, and a search there compares them. Blocks too large
for that are searched key by key. Texts with equal sets count as one from the start, and a search gives no
more links than hold its groups together, however large they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.components import components
from changefold.llm.tables import stored, with_row_id
from changefold.llm.text import mixed, shingle_sets, slices

#: Sets in a piece of a block; a larger block is searched piece by piece.
PIECE = 1000

#: From sorted shingle hashes and where each set's begin: the set of each key, and the keys.
Keys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Block:
    """Sets to compare: sorted shingle hashes, sizes, and the group that links have brought each to so far.

    Only pairs of which one is ``asked`` for are compared, and where there are two pieces, only pairs
    across them.
    """

    def __init__(self, sets: list[np.ndarray], asked: np.ndarray, piece: np.ndarray) -> None:
        self.sets, self.asked, self.piece = sets, asked, piece
        self.sizes = np.array([len(x) for x in sets])
        self.group = np.arange(len(sets))
        self.two_pieces = len(piece) > 0 and piece.min() != piece.max()
        self.links: list[tuple[int, int]] = []

    def open(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Whether others are still to be compared with a set: in another group, and near enough in size."""
        sizes, size = self.sizes[others], self.sizes[one]
        fits = (self.group[others] != self.group[one]) & (np.minimum(sizes, size) * 100 >= np.maximum(sizes, size) * percent)
        return fits & (self.piece[others] != self.piece[one]) if self.two_pieces else fits

    def link(self, one: int, other: int) -> None:
        if self.group[one] != self.group[other]:
            self.group[self.group == self.group[other]] = self.group[one]
            self.links.append((one, other))


Search = Callable[[Block], None]


def _identity(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(0x2545F4914F6CDD1D)))])
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _describe(size: int, keys_of: Keys) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            owner, keys = keys_of(hashes, first)
            order = np.argsort(owner, kind="stable")
            begins = np.searchsorted(owner[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            sizes = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_id"), batch.column("text_id"), pa.array(sizes.astype(np.int64)), pa.array(_identity(hashes, first), mask=sizes == 0),
                 pa.ListArray.from_arrays(pa.array(begins), pa.array(keys[order].view(np.int64)))], ["doc_id", "row_id", "text_id", "n_shingles", "node", "keys"])
    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(_identity(hashes, first)), lists], ["node", "shingles"])
    return run


def _links(blocks: DataFrame, sets: DataFrame, search: Search) -> DataFrame:
    """Links within each block between sets of which at least one is ``asked`` for.

    blocks: ``node``, ``block`` and ``asked``. The sets asked for are dealt to pieces, and so are the others;
    each piece asked for is searched by itself and against all other pieces.
    """
    sizes = blocks.groupBy("block").agg(*(F.ceil(F.count_if(x) / PIECE).cast("int").alias(name) for name, x in (("n_asked", F.col("asked")), ("n_other", ~F.col("asked")))))
    own = F.when(F.col("asked"), F.pmod(F.xxhash64("node"), "n_asked")).otherwise(F.col("n_asked") + F.pmod(F.xxhash64("node"), "n_other")).cast("int")
    last = F.when(F.col("asked"), F.col("n_asked") + F.col("n_other")).otherwise(F.col("n_asked")) - 1
    dealt = (blocks.join(sizes, "block").filter("n_asked > 0").withColumn("piece", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .select("node", "block", "asked", "piece", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high")))

    def run(table: pa.Table) -> pa.Table:
        node, asked, piece = (table[x].to_numpy() for x in ("node", "asked", "piece"))
        block = Block([x.values.to_numpy().view(np.uint64) for x in table["shingles"].combine_chunks()], asked, piece)
        search(block)
        a, b = np.array(block.links, np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    return dealt.join(sets, "node").groupBy("block", "low", "high").applyInArrow(run, "a long, b long")


def linked_texts(docs: DataFrame, shingle: int, keys_of: Keys, search: Search, whole: int = PIECE) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text), ``n_shingles``, ``component_id`` and ``is_first`` for each row.

    component_id is the least doc_id that links lead to, or null if no row there has one; is_first marks the rows
    of that doc_id, and of the least text_id where several texts share it. Texts without words link with nothing.
    Blocks of up to ``whole`` different sets are searched as a whole, in larger ones only texts that share a key are
    compared. Columns other than doc_id and text are not looked at.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = with_row_id(docs)
    rows = stored(texts.withColumn("text_id", F.xxhash64("text")).mapInArrow(
        _describe(shingle, keys_of), f"doc_id {kind}, row_id long, text_id long, n_shingles long, node long, keys array<long>"), "sets")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    nodes = rows.filter("node is not null").groupBy("node").agg(F.min("row_id").alias("row_id"), F.min(rank).alias("least"), F.first("keys").alias("keys"))
    nodes = stored(nodes, "sets")
    keys = nodes.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").select("key", "hub")
    members = stored(keys.join(shared, "key"), "members")
    stars = members.select("node", F.col("hub").alias("block")).distinct()
    blocks = components(stars.select(F.col("node").alias("a"), F.col("block").alias("b")))
    blocks = blocks.select("node", F.col("component").alias("block"))
    blocks = blocks.unionByName(blocks.select(F.col("block").alias("node"), "block")).distinct()
    blocks = stored(blocks.join(blocks.groupBy("block").agg((F.count("*") > whole).alias("large")), "block"), "blocks")
    texts = texts.select("row_id", "text").join(nodes.join(blocks, "node").select("row_id").distinct(), "row_id", "left_semi")
    sets = stored(texts.mapInArrow(_sets(shingle), "node long, shingles array<long>").dropDuplicates(["node"]), "sets")

    # In blocks too large for one search, each key's texts are compared with its least one first; then, where a
    # key's texts are still apart, all that are not in its largest group.
    large = blocks.filter("large").select("node")
    first = blocks.filter("not large").select("node", "block", F.lit(True).alias("asked")).unionByName(
        stars.join(large, "node", "left_semi").select("node", "block", (F.col("node") == F.col("block")).alias("asked")))
    links = stored(_links(first, sets, search), "links")
    parts = components(links)
    apart = members.join(large, "node", "left_semi").join(parts, "node", "left").select("node", F.col("key").alias("block"), F.coalesce("component", "node").alias("component"))
    largest = apart.groupBy("block", "component").count().groupBy("block").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
    rest = stored(apart.join(largest.filter("groups > 1"), "block").select("node", "block", (F.col("component") != F.col("largest")).alias("asked")), "blocks")
    if not rest.isEmpty():
        parts = components(stored(links.unionByName(_links(rest, sets, search)), "links"))

    classes = nodes.join(parts, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    firsts = classes.groupBy("component").agg(F.min("least").alias("first"))
    found = rows.join(classes.join(firsts, "component").select("node", "first"), "node", "left")
    alone = F.col("node").isNull()
    return found.select("doc_id", "text_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                        (alone | (rank == F.col("first"))).alias("is_first"))
