"""The manifest against one that is built in memory, with trees of very different sizes."""

from __future__ import annotations

import hashlib

from rillet.llm.manifest import BLOCK, MidstateTree, manifest
from rillet.sources.shared_tables import SharedTables


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _beside(levels: list[list[str]], at: int) -> list[tuple[str, bool]]:
    """The sibling on each level, empty for a node without one, and whether it lies to the left."""
    return [((*row, "")[(at >> n) ^ 1], bool((at >> n) & 1)) for n, row in enumerate(levels[:-1])]


def plain_manifest(rows: list[tuple[str | None, int | None, str, str]]) -> list[tuple]:
    """What ``manifest`` returns for rows of tree, key, leaf and current digest."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(row[0], []).append(row)
    built = [_levels([r[2] for r in tree]) for tree in trees.values()]
    top = _levels([levels[-1][0] for levels in built])
    out = []
    for i, (levels, tree) in enumerate(zip(built, trees.values())):
        for j, (_, key, leaf, node) in enumerate(tree):
            steps = _beside(levels, j) + _beside(top, i)
            for sibling, left in steps:
                node = digest(sibling, node) if left else digest(node, sibling)
            out.append((key, leaf, levels[-1][0], top[-1][0], digest(*[s for s, _ in steps]), node, node == top[-1][0]))
    return out


def test_folding_resumes_kept_states():
    nodes = [digest(str(i)).encode() for i in range(11)]
    tree = MidstateTree(nodes)
    for at in range(len(nodes)):
        changed = [*nodes[:at], b"changed", *nodes[at + 1 :]]
        assert tree.fold(at, b"changed") == MidstateTree(changed).root != tree.root == tree.fold(at, nodes[at])


def test_manifest(spark):
    places = [("en", i) for i in range(2 * BLOCK + 1)] + [(None, 5), (None, None), ("", 7), ("", 7), ("é", 1)] + [("z", i) for i in range(3)]
    rows = [(tree, key, digest(f"{key}"), digest(f"{key}", "x" * (i % 5 == 0))) for i, (tree, key) in enumerate(places)]
    df = spark.createDataFrame([(*r, "z", 0) for r in rows], "tree string, key long, leaf string, current string, digest string, position int")
    got = [tuple(r) for r in manifest(df, SharedTables(spark, "manifest-test")).collect()]
    assert sorted(got, key=str) == sorted(plain_manifest(rows), key=str)


def test_no_rows_and_one_row(spark):
    df = spark.createDataFrame([("a", 1, "l", "l")], "tree string, key long, leaf string, current string")
    assert manifest(df.limit(0), SharedTables(spark, "manifest-test")).collect() == []
    assert [tuple(r) for r in manifest(df, SharedTables(spark, "manifest-test")).collect()] == [(1, "l", "l", "l", digest(""), "l", True)]
