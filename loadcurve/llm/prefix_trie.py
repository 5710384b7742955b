"""A trie of all conversations, turn by turn: who shares which beginning, and what sharing it saves.

Turns become numbers of a dictionary, and the distinct conversations are sorted by them.
Every run of sorted conversations is a shard with a ternary search tree of its own. Only
the nodes on a shard's first and last path can lie in other shards too; they stay open
and are merged, neighbour by neighbour, until one group of shards is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import stored
from loadcurve.session import ship_package

#: Neighbouring shards whose open nodes one task merges.
MERGED_SHARDS = 64


@dataclass(slots=True, eq=False)
class Node:
    """One beginning of conversations: its last turn, its place in the search tree and what is known of its subtree."""

    turn: int = 0
    size: int = 0
    depth: int = 0
    parent: Node | None = None
    low: Node | None = None
    high: Node | None = None
    after: Node | None = None
    members: int = 0
    conv_id: int | None = None
    sequence: str | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    key: bytes | None = None  # set for nodes that are or were open
    first: bool = False
    last: bool = False

    def child(self, turn: int, size: int) -> tuple[Node, bool]:
        """The node one turn further, and whether it is new."""
        at, link = self, "after"
        while found := getattr(at, link):
            if found.turn == turn:
                return found, False
            at, link = found, "low" if turn < found.turn else "high"
        made = Node(turn, size, self.depth + 1, self)
        setattr(at, link, made)
        return made, True

    def join(self, members: int, conv_id: int) -> None:
        self.members += members
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves: sorted keys give a balanced tree."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(middle + 1, b), (a, middle)]


def grow(rows: list[dict]) -> list[Node]:
    """The nodes of a shard, parents first; ``rows`` are sorted distinct conversations."""
    nodes = [Node(key=b"")]
    for i in median_order(len(rows)):
        row, at = rows[i], nodes[0]
        at.join(row["members"], row["conv_id"])
        for turn, size in zip(row["turns"], row["sizes"], strict=True):
            at, new = at.child(turn, size)
            if new:
                nodes.append(at)
            at.join(row["members"], row["conv_id"])
        at.sequence = row["sequence"]
    for row, side in ((rows[0], "first"), (rows[-1], "last")):
        at = nodes[0]
        setattr(at, side, True)
        for turn in row["turns"]:
            key, (at, _) = at.key, at.child(turn, 0)
            at.key = at.key or hashlib.blake2b(key + turn.to_bytes(8, "little"), digest_size=16).digest()
            setattr(at, side, True)
    return nodes


def settle(nodes: list[Node]) -> None:
    """Add up the subtrees of all nodes that lie on neither edge; parents stand before their children."""
    for node in reversed(nodes):
        if not (node.first or node.last):
            node.leaves += not node.children
            node.saved += (node.members - 1) * node.size
            if node.parent:
                node.parent.children += 1
                node.parent.leaves += node.leaves
                node.parent.saved += node.saved


def merge(shards: list[list[Node]], whole: bool = False) -> list[Node]:
    """The open nodes of neighbouring shards as one shard's; ``whole`` if there are no others."""
    found: dict[bytes, Node] = {}
    for shard, nodes in enumerate(shards):
        for node in nodes:
            own = found.get(node.key)
            if own is None:
                own = found[node.key] = Node(size=node.size, depth=node.depth, key=node.key, parent=node.parent and found[node.parent.key])
            own.join(node.members, node.conv_id)
            own.sequence = own.sequence or node.sequence
            own.children, own.leaves, own.saved = own.children + node.children, own.leaves + node.leaves, own.saved + node.saved
            own.first |= node.first and shard == 0 and not whole
            own.last |= node.last and shard == len(shards) - 1 and not whole
    nodes = sorted(found.values(), key=lambda node: node.depth)
    settle(nodes)
    return nodes


_ROW = pa.schema([
    ("shard", pa.int64()), ("open", pa.bool_()), ("first", pa.bool_()), ("last", pa.bool_()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("parent_id", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("size", pa.int64()), ("members", pa.int64()),
    ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64()), ("sequence", pa.string())])
_ROW_SQL = ("shard bigint, open boolean, first boolean, last boolean, key binary, parent_key binary, parent_id bigint, conv_id bigint, "
            "depth bigint, size bigint, members bigint, children bigint, leaves bigint, saved bigint, sequence string")


def _rows(nodes: Iterable[Node], shard: int) -> pa.RecordBatch:
    """Nodes as rows; the parent's smallest member is known once the parent is complete, else its key names it."""
    columns = list(zip(*(
        (shard, n.first or n.last, n.first, n.last, n.key, parent.key if (parent := n.parent) else None,
         parent.conv_id if parent and parent.key is None else None, n.conv_id, n.depth, n.size, n.members, n.children, n.leaves, n.saved,
         n.sequence) for n in nodes), strict=True)) or [()] * len(_ROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROW, strict=True)], schema=_ROW)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sorted conversations, a shard per batch; the shards' open nodes are merged on the way."""
    shard, still_open = TaskContext.get().partitionId(), []
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = grow(batch.to_pylist())
        settle(nodes)
        yield _rows((n for n in nodes if not (n.first or n.last)), shard)
        edge = [n for n in nodes if n.first or n.last]
        merged = merge([still_open, edge]) if still_open else edge
        yield _rows((n for n in merged if not (n.first or n.last)), shard)
        still_open = [n for n in merged if n.first or n.last]
    yield _rows(still_open, shard)


def _merging(whole: bool, merged_shards: int) -> Callable[[pa.Table], pa.Table]:
    """A function that merges the open nodes of a group of shards."""
    kept = ("size", "depth", "key", "first", "last", "members", "conv_id", "sequence", "children", "leaves", "saved")

    def merge_rows(table: pa.Table) -> pa.Table:
        shards: dict[int, dict[bytes, Node]] = {}
        for row in sorted(table.to_pylist(), key=lambda r: (r["shard"], r["depth"])):
            nodes = shards.setdefault(row["shard"], {})
            nodes[row["key"]] = Node(parent=nodes.get(row["parent_key"]), **{c: row[c] for c in kept})
        merged = merge([list(nodes.values()) for nodes in shards.values()], whole)
        return pa.Table.from_batches([_rows(merged, min(shards) // merged_shards)])

    return merge_rows


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation as numbers of its turns: conv_id, ``turns``, ``sizes`` (bytes of the texts) and ``sequence``.

    Equal turns (role and text) have equal numbers, and equal conversations the same
    ``sequence``, a checksum. Turns are ordered by ``turn``, NULL first, then by their
    numbers. NULL roles and texts are empty ones. ``conversations`` (conv_id) adds
    conversations without turns; rows with a NULL conv_id belong to none and are left out.
    Other columns are not read. A conversation takes some 16 bytes a turn in one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = stored(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", said.alias("said"), F.octet_length(text).alias("size")), "turns")
    dictionary = stored(rows.select("said").distinct().select("said", F.monotonically_increasing_id().alias("number")), "turn-numbers")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "number", "size")))
    paths = rows.join(dictionary, "said").groupBy("conv_id").agg(ordered.alias("t")).select(
        "conv_id", F.col("t.number").alias("turns"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct()
        paths = ids.join(paths, "conv_id", "left").select(
            "conv_id", *(F.coalesce(c, F.array().cast(paths.schema[c].dataType)).alias(c) for c in ("turns", "sizes")))
    return stored(paths.withColumn("sequence", F.md5(F.array_join("turns", ",").cast("binary"))), "conversation-paths")


def prefix_trie(paths: DataFrame, merged_shards: int = MERGED_SHARDS) -> DataFrame:
    """One row per distinct beginning of the conversations of :func:`conversation_paths`, the empty one included.

    conv_id: the smallest conversation that begins so; depth: its turns; parent_conv_id:
    that of the beginning one turn shorter (NULL for the root); n_convs; n_children;
    n_leaves: beginnings in its subtree that nothing follows; saved_tokens: bytes of text
    that need not be read again if every beginning in its subtree is read once; sequence:
    that of the conversations that end there, NULL if none does. Without conversations
    there is no row.
    """
    ship_package(paths.sparkSession)
    # Copies become one row before anything is sorted.
    distinct = paths.groupBy("sequence").agg(F.count("*").alias("members"), F.min(F.struct("conv_id", "turns", "sizes")).alias("p"))
    ranges = distinct.select("sequence", "members", "p.*").repartitionByRange("turns").sortWithinPartitions("turns")
    nodes = stored(ranges.mapInArrow(_build, _ROW_SQL), "trie")
    done, still_open = nodes.where("not open"), nodes.where("open")
    shards = (still_open.agg(F.max("shard")).first()[0] or 0) + 1
    while shards:
        whole = shards <= merged_shards
        groups = still_open.groupBy((F.col("shard") / merged_shards).cast("bigint").alias("group"))
        nodes = stored(groups.applyInArrow(_merging(whole, merged_shards), _ROW_SQL), "trie")
        done, still_open = done.unionByName(nodes.where("not open")), nodes.where("open")
        shards = 0 if whole else -(-shards // merged_shards)
    parents = done.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_id"))
    return done.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_id", "merged_id").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "sequence")


def conversation_lists(paths: DataFrame) -> DataFrame:
    """For every ``sequence``, the SHA-256 of its conversation ids, ascending and comma-joined (``ends_sha256``).

    Ids are joined in pieces first, then hashed piece by piece, so copies of one
    conversation are never held together.
    """
    ship_package(paths.sparkSession)
    pieces = paths.groupBy("sequence", F.floor(F.col("conv_id") / 10_000).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["sequence", "ends_sha256"]
        current, state = None, None
        for batch in batches:
            out = []
            for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if sequence != current:
                    out += [(current, state.hexdigest())] if state else []
                    current, state = sequence, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*out, strict=True)], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], names)

    ordered = pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids")
    return ordered.mapInArrow(digest, "sequence string, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with the checksum of the conversations that end there."""
    paths = conversation_paths(turns, conversations)
    ends = prefix_trie(paths).join(conversation_lists(paths), "sequence", "left").drop("sequence")
    return ends.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
