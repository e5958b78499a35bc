"""A Merkle manifest of a dataset: one digest for all rows, against which any row can be checked alone.

Rows hang below the root in trees of their own, such as one for each language. Every
parent keeps copies of its hash state from before each child. A changed row is folded
into the root by resuming those states with the new digest and hashing what lies to the
right of it; nothing to its left is hashed again.

Trees are built in blocks of ``BLOCK`` neighbouring nodes, so a tree that holds most of
the rows is spread over many tasks. A block's root is a node of the next level. On the
way back down, each block gets the digests beside the path from its own root to the top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.broadcast import broadcast_if_small
from rillet.sources.shared_tables import SharedTables

#: Children of a parent, and levels and leaves of a block.
ARITY = 2
LEVELS = 10
BLOCK = ARITY**LEVELS

_PATH = ["subroot", "root", "left", "right"]


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a record in hex: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class MidstateTree:
    """The parents over some nodes, up to a single one or for a fixed number of levels.

    Each parent has, for each of its children, the hash state before that child.
    Digests are hashed as hex text.
    """

    def __init__(self, nodes: list[bytes], levels: int | None = None):
        self.parents: list[list[tuple[list[bytes], list]]] = []
        while len(self.parents) < levels if levels is not None else len(nodes) > 1:
            row, above = [], []
            for first in range(0, len(nodes), ARITY):
                children, state, states = nodes[first : first + ARITY], hashlib.sha256(), []
                for child in children:
                    states.append(state.copy())
                    state.update(child)
                row.append((children, states))
                above.append(state.hexdigest().encode())
            self.parents.append(row)
            nodes = above
        self.root = nodes[0]

    def fold(self, at: int, node: bytes) -> bytes:
        """The root with ``node`` in place of the leaf ``at``."""
        for row in self.parents:
            (children, states), slot = row[at // ARITY], at % ARITY
            node = _resumed(states[slot], node, b"".join(children[slot + 1 :]))
            at //= ARITY
        return node

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """What lies left and right of the path from the leaf ``at``, level by level."""
        for row in self.parents:
            children, slot = row[at // ARITY][0], at % ARITY
            yield b"".join(children[:slot]), b"".join(children[slot + 1 :])
            at //= ARITY


def _resumed(state, node: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(node)
    state.update(right)
    return state.hexdigest().encode()


def _tree(digests: list[str], size: int) -> MidstateTree:
    """A block's part of a tree of ``size`` nodes."""
    return MidstateTree([d.encode() for d in digests], LEVELS if size > BLOCK else None)


def _block_roots(digests: pa.Array, size: pa.Array) -> pa.Array:
    return pa.array([_tree(d.as_py(), n.as_py()).root.decode() for d, n in zip(digests, size)], pa.string())


def _placed(nodes: DataFrame, tables: SharedTables) -> DataFrame:
    """Add the ``position`` of each node in its ``tree`` by ``key`` and digest, and the tree's ``size``.

    Nodes are written in order over many files. A file's place among those of a tree and a
    row's place in its file then give the position, so no task has to see a whole tree.
    """
    order = ["tree", "key", "digest"]
    written = tables.write(nodes.repartitionByRange(*order).sortWithinPartitions(*order), "ordered-nodes")
    rows = written.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    pieces = rows.groupBy("tree", "file").agg(F.min("row").alias("first"), F.count("*").alias("rows"), F.min(F.struct("key", "digest")).alias("least"))
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("least")) - F.col("rows")
    pieces, _ = broadcast_if_small(pieces.select("tree", "file", (before - F.col("first")).alias("shift"), F.sum("rows").over(Window.partitionBy("tree")).alias("size")))
    return rows.join(pieces, ["tree", "file"]).withColumn("position", F.col("row") + F.col("shift")).drop("file", "row", "shift")


def _grown(nodes: DataFrame, tables: SharedTables) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all levels from the leaves up, and each tree's root with the level of its last block."""
    root, levels, tops = F.arrow_udf(_block_roots, "string"), [], []
    while not nodes.isEmpty() or not levels:
        fields = [c for c in nodes.columns if c not in ("tree", "size")]
        block = F.floor(F.col("position") / BLOCK).alias("block")
        blocks = tables.write(nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("position", *[f for f in fields if f != "position"]))).alias("nodes")), "blocks")
        roots = tables.write(blocks.select("tree", "size", "block", root("nodes.digest", "size").alias("digest")), "block-roots")
        tops.append(roots.where(F.col("size") <= BLOCK).select("tree", "digest", F.lit(len(levels)).alias("level")))
        levels.append(blocks)
        nodes = roots.where(F.col("size") > BLOCK).select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"), "digest")
    return levels, reduce(DataFrame.unionByName, tops)


def _with_paths(levels: list[DataFrame], tops: DataFrame, tables: SharedTables) -> DataFrame:
    """The blocks of the leaves, each with the path from its root to the top.

    ``tops`` has the path above each tree and the level of the tree's last block.
    """
    paths = None
    for level in reversed(range(len(levels))):
        last = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("block"), *_PATH)
        paths, _ = broadcast_if_small(last if paths is None else paths.unionByName(last))
        blocks = levels[level].join(paths, ["tree", "block"])
        if level:
            paths = tables.write(blocks.mapInArrow(_node_paths, _PATHS).select("tree", F.col("position").alias("block"), *_PATH), "paths")
    return blocks


def _node_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a block: its place and the digests beside its path to the root."""
    for batch in batches:
        for row in batch.to_pylist():
            tree, out = _tree([n["digest"] for n in row["nodes"]], row["size"]), []
            for at, node in enumerate(row["nodes"]):
                left, right = zip(*tree.siblings(at)) if tree.parents else ((), ())
                out.append({
                    "tree": row["tree"], "position": node["position"], "key": node.get("key"), "subroot": row["subroot"] or node["digest"], "root": row["root"],
                    "left": [x.decode() for x in left] + row["left"], "right": [x.decode() for x in right] + row["right"],
                })
            yield pa.RecordBatch.from_pylist(out, _PATHS_ARROW)


_PATHS = "tree string, position long, key string, subroot string, root string, left array<string>, right array<string>"
_PATHS_ARROW = pa.schema([
    ("tree", pa.string()), ("position", pa.int64()), ("key", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
    ("left", pa.list_(pa.string())), ("right", pa.list_(pa.string())),
])


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each leaf of a block with its proof and with the root that its current digest leads to."""
    for batch in batches:
        for i, row in enumerate(batch.select(["size", *_PATH]).to_pylist()):
            nodes = batch["nodes"][i].values
            digests, current = (nodes.field(name) for name in ("digest", "current"))
            tree = _tree(digests.to_pylist(), row["size"])
            above = "".join(a + b for a, b in zip(row["left"], row["right"])).encode()
            states = [(hashlib.sha256(a.encode()), b.encode()) for a, b in zip(row["left"], row["right"])]
            proofs, folded = [], []
            for at, now in enumerate(current.to_pylist()):
                proofs.append(hashlib.sha256(b"".join(a + b for a, b in tree.siblings(at)) + above).hexdigest())
                folded.append(reduce(lambda node, step: _resumed(step[0], node, step[1]), states, tree.fold(at, now.encode())).decode())
            same = [pa.repeat(row[name], len(nodes)) for name in ("subroot", "root")]
            columns = [nodes.field("key"), digests, *same, pa.array(proofs), pa.array(folded)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def manifest(rows: DataFrame, tables: SharedTables) -> DataFrame:
    """The manifest of ``rows`` and whether each still matches it.

    ``rows`` has ``tree``, the name of the tree that a row belongs to, ``key``, which orders
    it there, ``leaf``, the digest that the manifest holds, and ``current``, that of the row
    as it is now. Returns ``key``, ``leaf``, ``subroot`` (of the row's tree), ``root``,
    ``proof_sha256`` (of all digests beside the path from leaf to root), ``folded_root``
    (the root that ``current`` leads to) and ``verified``. Null trees and keys come first;
    rows with equal keys follow their digests, and repeated rows each have a leaf.
    """
    # A mark before each name keeps null apart from the empty name and first in order.
    named = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("-"))
    leaves = tables.write(rows.select(named.alias("tree"), "key", F.col("leaf").alias("digest"), "current"), "leaves")
    levels, tops = _grown(_placed(leaves, tables), tables)
    upper_levels, top = _grown(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), tables), tables)
    nothing = F.array().cast("array<string>")
    start = top.select("tree", "level", F.lit("").alias("subroot"), F.col("digest").alias("root"), nothing.alias("left"), nothing.alias("right"))
    trees = _with_paths(upper_levels, start, tables).mapInArrow(_node_paths, _PATHS).select(F.col("key").alias("tree"), *_PATH)
    blocks = _with_paths(levels, trees.join(tops.select("tree", "level"), "tree"), tables)
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType), *[T.StructField(c, T.StringType()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]])
    return blocks.mapInArrow(_checked, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
