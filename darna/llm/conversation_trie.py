"""The trie of conversation prefixes: which conversations begin alike, and what sharing their beginnings saves.

A node is a distinct sequence of first turns.  Conversations are put in the
order of their turns and dealt out by range, so the members of a node stand
next to each other, and a shard can finish every node except those on the way
to its first and its last conversation.  These boundary nodes are few; their
parts are summed over the shards afterwards.  A group of equal conversations
may fill many shards.

Inside a shard the turns are encoded by a dictionary, and the prefixes form
ternary search trees: the turns that can follow a node make a binary tree,
which stays balanced because the median conversation is inserted first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darna.session import materialize

_KEY = 16  # bytes of a turn's digest
NO_ENDS = hashlib.sha256().hexdigest()
_NUMBERS = ["line", "depth", "chars", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
PIECES = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), *((c, pa.int64()) for c in _NUMBERS), ("ends", pa.string())])
PIECES_DDL = ", ".join(["key binary, parent_key binary", *(f"{c} bigint" for c in _NUMBERS), "ends string"])


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): conv_id, turns.

    ``turns`` lists a digest and the length of every turn, by turn number
    (null first), then role and text.  Null roles and texts count as empty,
    repeated rows as turns of their own; rows without a conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role, text)
    placed = rows.select("conv_id", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).alias("place"),
                         F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("key"),
                         F.char_length("text").alias("chars"))
    listed = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "key", "chars"))).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars"))).alias("turns"))


class _Tree:
    """Ternary search trees: ``low`` and ``high`` lead to other turns at the same place, ``same`` to the turns after it."""

    def __init__(self):
        self.turn, self.chars, self.low, self.high, self.same = [-1], [0], [0], [0], [0]  # node 0 is the root; no link leads to it

    def _new(self, turn: int, chars: int) -> int:
        for column, value in zip((self.turn, self.chars, self.low, self.high, self.same), (turn, chars, 0, 0, 0)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], chars: list[int]) -> list[int]:
        """The nodes of every prefix, from the root on."""
        way = [0]
        for turn, size in zip(turns, chars):
            links, holder = self.same, way[-1]
            while at := links[holder]:
                if turn == self.turn[at]:
                    break
                links, holder = self.low if turn < self.turn[at] else self.high, at
            else:
                at = links[holder] = self._new(turn, size)
            way.append(at)
        return way

    def walk(self) -> list[tuple[int, int, int]]:
        """Every node with the node before it and its depth; no node comes before its parent."""
        out, todo = [(0, -1, 0)], [(self.same[0], 0, 1)]
        while todo:
            at, parent, depth = todo.pop()
            if at:
                out.append((at, parent, depth))
                todo += [(self.low[at], parent, depth), (self.high[at], parent, depth), (self.same[at], at, depth + 1)]
        return out


def _joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def shard_nodes(number: int, ids: list[int], paths: list[bytes], chars: list[list[int]]) -> list[dict]:
    """The nodes of one shard's conversations, which are ordered by path and conv_id.

    Finished nodes have no ``key``.  Boundary nodes have one, and the numbers
    that their other nodes in this shard add up to.
    """
    _, codes = np.unique(np.frombuffer(b"".join(paths), f"S{_KEY}"), return_inverse=True)
    codes = codes.tolist()
    ends = np.cumsum([len(p) // _KEY for p in paths]).tolist()
    first = [n for n in range(len(paths)) if not n or paths[n] != paths[n - 1]]
    runs = list(zip(first, [*first[1:], len(paths)]))  # equal conversations
    tree, ways, own, todo = _Tree(), {}, {}, [(0, len(runs))]
    while todo:
        a, b = todo.pop()
        if a < b:
            middle = (a + b) // 2
            row, until = runs[middle]
            way = tree.insert(codes[ends[row] - len(chars[row]):ends[row]], chars[row])
            own[way[-1]] = ids[row:until]
            if middle in (0, len(runs) - 1):
                ways[middle] = way
            todo += [(a, middle), (middle + 1, b)]
    order, size = tree.walk(), len(tree.turn)
    lines = [ways[0], ways[len(runs) - 1]]
    boundary = set(lines[0]) | set(lines[1])
    convs, children, leaves, saved, least = [0] * size, [0] * size, [0] * size, [0] * size, [None] * size
    for at, parent, _ in reversed(order):
        if at in own:
            convs[at] += len(own[at])
            least[at] = min(own[at][0], own[at][0] if least[at] is None else least[at])
        if at not in boundary:
            leaves[at] += not children[at]
            saved[at] += (convs[at] - 1) * tree.chars[at]
            children[parent] += 1
        if at:
            for column in (convs, leaves, saved):
                column[parent] += column[at]
            least[parent] = least[at] if least[parent] is None else min(least[at], least[parent])

    keys, out = {}, []
    for side, (way, path) in enumerate(zip(lines, (paths[0], paths[-1]))):
        digest = hashlib.blake2b(digest_size=_KEY)
        for depth, at in enumerate(way):
            if depth:
                digest.update(path[(depth - 1) * _KEY:depth * _KEY])
            row = {"line": 2 * number + side, "depth": depth, "chars": tree.chars[at], "key": digest.digest(),
                   "parent_key": keys[way[depth - 1]] if depth else None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved": 0}
            if at not in keys:  # what both lines share counts once
                keys[at] = row["key"]
                row |= {"conv_id": least[at], "n_convs": convs[at], "n_children": children[at], "n_leaves": leaves[at], "saved": saved[at],
                        "ends": _joined(own[at]) if at in own else None}
            out.append(row)
    for at, parent, depth in order:
        if at not in boundary:
            out.append({"depth": depth, "conv_id": least[at], "n_convs": convs[at], "n_children": children[at], "n_leaves": leaves[at], "saved": saved[at],
                        "ends": hashlib.sha256(_joined(own[at]).encode()).hexdigest() if at in own else NO_ENDS,
                        **({"parent_key": keys[parent]} if parent in boundary else {"parent_conv_id": least[parent]})})
    return out


def _in_shards(shard_turns: int):
    """A partition's conversations, in shards of bounded size."""

    def run(batches):
        number, held, rows = TaskContext.get().partitionId() << 24, 0, []

        def nodes():
            found = shard_nodes(number, *map(list, zip(*rows)))
            for at in range(0, len(found), 10_000):
                yield pa.RecordBatch.from_pylist(found[at:at + 10_000], PIECES)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "chars"))):
                rows.append(row)
                held += len(row[2]) + 1
                if held >= shard_turns:
                    yield from nodes()
                    number, held, rows = number + 1, 0, []
        if rows:
            yield from nodes()

    return run


def _digests(batches):
    """SHA-256 of each key's texts, joined by commas; rows come ordered by key, and no text is kept."""
    now, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(*(batch.column(c).to_pylist() for c in ("key", "ends"))):
            if key != now:
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[n] for d in done], t) for n, t in enumerate((pa.binary(), pa.string()))], ["key", "ends_sha256"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def prefix_nodes(conversations: DataFrame, shard_turns: int = 200_000) -> DataFrame:
    """All distinct prefixes of ``conversations`` (conv_id, turns as ``gather_turns`` lists them).

    Each prefix, the empty one included, is a row: ``conv_id``, the least
    conversation that begins with it, and ``depth``, its number of turns,
    identify it; ``parent_conv_id`` is that of the prefix one turn shorter.
    ``n_convs`` conversations begin with it, ``n_children`` prefixes are one
    turn longer, ``n_leaves`` of those that begin with it have no longer one.
    ``saved_tokens`` counts the characters that needn't be read again when the
    turns from here on are read once for all conversations that share them.
    ``ends_sha256`` is a digest of the conversations that end here.

    Null or empty turns make a conversation that ends at the root; one without
    a conv_id is left out.  Rows that repeat a conv_id count one by one.
    Without conversations there are no nodes.  Other columns aren't used.  A
    task holds about ``shard_turns`` turns at a time, or one longer conversation.
    """
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce("turns", F.array().cast("array<struct<key:string, chars:int>>"))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(turns["key"], "")).alias("path"), turns["chars"].alias("chars"))
    ordered = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = materialize(ordered.mapInArrow(_in_shards(shard_turns), PIECES_DDL), "prefix-pieces")

    boundary = pieces.where("key is not null")
    merged = boundary.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("line").alias("home"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.first("parent_key").alias("parent_key"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")))
    below = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    merged = materialize(merged.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more"),
                         "boundary-nodes")
    # A boundary node's own leaf and savings count for all nodes before it, which lie on the same line.
    here = F.col("line") == F.col("home")
    upwards = Window.partitionBy("line").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = boundary.select("key", "line").join(merged, "key").select(
        "key", F.sum((here & (F.col("n_children") == 0)).cast("long")).over(upwards).alias("leaves"),
        F.sum(F.when(here, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)).over(upwards).alias("own"))
    own = own.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("own").alias("own"))
    ends = (boundary.where("ends is not null").select("key", "line", "ends").repartition("key").sortWithinPartitions("key", "line")
            .mapInArrow(_digests, "key binary, ends_sha256 string"))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("boundary_parent"))
    whole = merged.join(own, "key").join(ends, "key", "left").join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.col("boundary_parent").alias("parent_conv_id"), "n_convs", "n_children", (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"),
        (F.col("saved") + F.col("own")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    inner = pieces.where("key is null").join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "boundary_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
    return whole.unionByName(inner)
