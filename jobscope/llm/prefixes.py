"""The prefix tree of conversations: which ones begin with the same turns.

A turn becomes an id of fixed width: a digest of its role and text, and the text's size.
A conversation is then a key of bytes, and a radix tree over the keys shares what they
have in common. Its nodes grow with their children, and runs without a branch are one
edge. Nodes of the result are the depths in it where a turn ends.

Keys are counted first, so repeated conversations are one row, then sorted and cut into
ranges. Each range has trees of its own. Only nodes on the border of two ranges occur in
both. The later one knows how many of its first nodes the earlier one has counted, so
that all parts of a node simply add up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a turn's id: 16 of its digest, 8 of its text's size.
WIDTH = 24
#: Keys, and their bytes, in one tree.
TREE_KEYS, TREE_BYTES = 20_000, 1 << 25
PART = "node string, parent string, depth int, conv_id long, n_convs long, n_children long, n_leaves long, read long, stored long"


class Few:
    """Up to 48 children, sorted by their first byte."""

    def __init__(self, first: tuple[int, Node]):
        self.firsts, self.nodes = bytearray([first[0]]), [first[1]]

    def get(self, byte: int) -> Node | None:
        n = bisect_left(self.firsts, byte)
        return self.nodes[n] if n < len(self.firsts) and self.firsts[n] == byte else None

    def put(self, byte: int, node: Node) -> Few | Many:
        """The children with ``node`` among them, in a larger layout if this one is full."""
        n = bisect_left(self.firsts, byte)
        if n < len(self.firsts) and self.firsts[n] == byte:
            self.nodes[n] = node
        elif len(self.nodes) == 48:
            return Many(self).put(byte, node)
        else:
            self.firsts.insert(n, byte)
            self.nodes.insert(n, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Many:
    """A place for each of 256 first bytes."""

    def __init__(self, few: Few):
        self.nodes: list[Node | None] = [None] * 256
        for byte, node in zip(few.firsts, few.nodes):
            self.nodes[byte] = node

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Many:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return filter(None, self.nodes)


#: Stands for the smallest id where no conversation is.
NO_ID = 1 << 63


class Node:
    """The bytes from the node above to this one, the conversations that end here, and the nodes below."""

    __slots__ = ("edge", "ended", "first", "below")

    def __init__(self, edge: bytes, ended: int = 0, first: int = NO_ID, below: Few | Many | None = None):
        self.edge, self.ended, self.first, self.below = edge, ended, first, below


def common_bytes(a: bytes, b: bytes) -> int:
    """How many bytes two keys have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:  # by halves
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def insert(root: Node, key: bytes, ended: int, first: int) -> None:
    """Add ``ended`` conversations with one key; ``first`` is the smallest of their ids."""
    node, at = root, 0
    while True:
        same = common_bytes(node.edge, key[at : at + len(node.edge)])
        at += same
        if same < len(node.edge):  # split the edge
            rest = Node(node.edge[same:], node.ended, node.first, node.below)
            node.edge, node.ended, node.first, node.below = node.edge[:same], 0, NO_ID, Few((rest.edge[0], rest))
        if at == len(key):
            node.ended, node.first = ended, first
            return
        below = node.below and node.below.get(key[at])
        if below is None:
            new = Node(key[at:], ended, first)
            node.below = node.below.put(key[at], new) if node.below else Few((key[at], new))
            return
        node = below


class Visit:
    """A node on the way through the tree, with its whole key and what is summed up below it."""

    def __init__(self, node: Node, above: Visit | None = None):
        self.node, self.above = node, above
        self.key = above.key + node.edge if above else b""
        #: The depth in turns above this node, and the digests of all keys from there on.
        self.top = len(above.key) // WIDTH if above else -1
        self.digests = above.digests[-1:] if above else [None, hashlib.md5()]
        for end in range((self.top + 1) * WIDTH, len(self.key) + 1, WIDTH) if above else ():
            self.digests.append(self.digests[-1].copy())
            self.digests[-1].update(self.key[end - WIDTH : end])
        self.n, self.first, self.children, self.leaves, self.read, self.stored = node.ended, node.first, 0, 0, 0, 0

    def name(self, depth: int) -> str | None:
        digest = self.digests[depth - self.top]
        return digest and digest.hexdigest()


def tree_nodes(keys: list[tuple[bytes, int, int]], counted: int, goes_on: bool) -> Iterator[tuple]:
    """This tree's part of each node, as in ``PART``.

    ``keys`` are sorted: (key, conversations, smallest id). The first ``counted`` nodes on
    the way to the first key, from the root, were counted in an earlier tree. ``goes_on``:
    the next tree has a key that begins with the last one here.
    """
    root = Node(b"")
    for key in keys:
        insert(root, *key)
    walk = [Visit(root)]
    for visit in walk:
        walk += [Visit(node, visit) for node in visit.node.below or ()]
    first_key, last_key = keys[0][0], keys[-1][0]
    for v in reversed(walk):
        if v.node.ended and not v.node.below and not (goes_on and v.key == last_key):
            v.leaves += 1
        for depth in range(len(v.key) // WIDTH, v.top, -1):
            end = depth * WIDTH
            size = int.from_bytes(v.key[max(end - 8, 0) : end])
            is_new = depth >= counted or first_key[:end] != v.key[:end]
            v.read += v.n * size
            v.stored += is_new * size
            yield v.name(depth), v.name(depth - 1) if depth else None, depth, v.first, v.n, v.children, v.leaves, v.read, v.stored
            v.children = int(is_new)
        if v.above:
            up = v.above
            up.n, up.first, up.children, up.leaves = up.n + v.n, min(up.first, v.first), up.children + v.children, up.leaves + v.leaves
            up.read, up.stored = up.read + v.read, up.stored + v.stored


def _counted_nodes(last_before: bytes | None, first: bytes) -> int:
    """How many nodes, from the root, lie on the way to both keys."""
    return 0 if last_before is None else common_bytes(last_before, first) // WIDTH + 1


def _trees(borders: dict[int, tuple[int, bool]]):
    """Sorted keys of a partition to the parts of its nodes, tree by tree."""

    def tables(nodes: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 6
        while rows := list(islice(nodes, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[c.split()[0] for c in PART.split(", ")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, size, counted, goes_on = [], 0, 0, False
        for batch in batches:
            for part, key, n, first in zip(*(column.to_pylist() for column in batch.columns)):
                if not keys:
                    counted, goes_on = borders[part]
                elif len(keys) >= TREE_KEYS or size >= TREE_BYTES:
                    last = keys[-1][0]
                    yield from tables(tree_nodes(keys, counted, key.startswith(last)))
                    keys, size, counted = [], 0, _counted_nodes(last, key)
                keys.append((key, n, first))
                size += len(key)
        if keys:
            yield from tables(tree_nodes(keys, counted, goes_on))

    return build


def conversation_keys(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """``conv_id, key, node`` of conversations given with an array of (role, text).

    ``node`` names the node where the conversation ends. Null roles and texts count as
    empty, null turns as none. Rows without an id are left out.
    """

    def turn_id(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))

    key = F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), turn_id), ""))
    rows = conversations.where(F.col(conv_id).isNotNull())
    return rows.select(F.col(conv_id).cast("long").alias("conv_id"), key.alias("key")).withColumn("node", F.md5("key"))


def prefix_nodes(keys: DataFrame) -> DataFrame:
    """All nodes of the tree over the ``keys`` of conversations; without any, none.

    ``node, conv_id, depth, parent, parent_conv_id, n_convs, n_children, n_leaves,
    saved_bytes``. Members of a node are the ``n_convs`` conversations that begin with its
    turns, and ``conv_id`` is the smallest. ``n_leaves`` counts nodes without children
    in its subtree, and ``saved_bytes`` what sharing saves there: for each node, the size
    of its last text times its members but one. A repeated row is a conversation of its own.
    """
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
    counts = counts.repartitionByRange("key").sortWithinPartitions("key").checkpoint()
    counts = counts.select(F.spark_partition_id().alias("part"), "key", "n", "first")
    in_order = Window.orderBy("part")
    ends = counts.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "part", F.lag("high").over(in_order).alias("before"), "low", "high", F.lead("low").over(in_order).alias("after")
    )

    @F.arrow_udf("int")
    def counted(before: pa.Array, low: pa.Array) -> pa.Array:
        return pa.array([_counted_nodes(*pair) for pair in zip(before.to_pylist(), low.to_pylist())], pa.int32())

    goes_on = F.coalesce(F.startswith("after", "high"), F.lit(False))
    borders = {part: (n, more) for part, n, more in ends.select("part", counted("before", "low"), goes_on).collect()}
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves")]
    nodes = (
        counts.mapInArrow(_trees(borders), PART)
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
            *sums, (F.sum("read") - F.sum("stored")).alias("saved_bytes"),
        )
        .checkpoint()
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    )
