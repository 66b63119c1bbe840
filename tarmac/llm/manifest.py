"""Merkle manifests: one digest for a whole dataset, and a short proof for each of its rows.

Rows are the leaves of one hash tree per group; the groups' roots are the leaves of one more
tree.  Eight neighbouring nodes hash to their parent.  A block of 512 nodes in order keeps each
of its three levels as one string of hex digests, so parents are digests of fixed-width pieces,
and the siblings of a node are the strings on either side of it.  The blocks' own digests are
numbered and go through the same steps until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import fresh, let, running_total
from tarmac.session import stage

#: Children of a node, levels inside a block, nodes of a block, and characters of a digest.
FAN = 8
LEVELS = 3
BLOCK = FAN**LEVELS
DIGEST = 64


def record_digest(*values: Column) -> Column:
    """The digest of a row's values in order: each with its length in bytes, or ``-`` for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in text]), 256)


def _parents(level: Column) -> Column:
    """The next level's digests as one string."""
    wide = FAN * DIGEST
    return let(level, lambda s: F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.length(s) - 1) / wide).cast("int")), lambda i: F.sha2(F.substr(s, i * wide + 1, F.lit(wide)), 256)), ""))


def _siblings(level: Column, node: Column) -> Column:
    """The digests before and behind a node among the children of its parent."""
    place = node % FAN
    return F.struct(
        F.substr(level, (node - place) * DIGEST + 1, place * DIGEST).alias("left"),
        F.substr(level, (node + 1) * DIGEST + 1, (FAN - 1 - place) * DIGEST).alias("right"),
    )


def _climb(nodes: DataFrame, largest: int, above) -> DataFrame:
    """``row``, ``path`` and ``top`` of each node (tree, position, total, digest, row).

    ``largest`` is the most nodes that a tree has.  ``above`` gives the roots of the trees
    (tree, digest) a ``path`` to what lies over them, and a ``top``.
    """
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"))
    blocks = blocks.withColumn("level_0", F.array_join(F.transform("nodes", lambda n: n["digest"]), ""))
    for k in range(LEVELS):  # a level with one node in the whole tree has no parents
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("total") > FAN**k, _parents(F.col(f"level_{k}"))))
    blocks = stage(blocks.withColumn("digest", F.coalesce(*[f"level_{k}" for k in range(LEVELS, -1, -1)])), "tree-blocks")
    tops = blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"), "digest")
    if largest > BLOCK:
        higher = _climb(tops.withColumn("row", F.struct("tree", "position")), -(-largest // BLOCK), above)
    else:
        higher = above(tops)
    higher = higher.select(F.col("row.tree").alias("of_tree"), F.col("row.position").alias("of_block"), F.col("path").alias("rest"), *[c for c in higher.columns if c not in ("row", "path")])
    joined = blocks.join(higher, [F.col("tree").eqNullSafe(F.col("of_tree")), F.col("block") == F.col("of_block")])

    def path(i: Column) -> Column:
        own = [F.when(F.col("total") > FAN**k, _siblings(F.col(f"level_{k}"), F.floor(i / FAN**k).cast("int"))) for k in range(LEVELS)]
        return F.concat(F.array_compact(F.array(*own)), F.col("rest"))

    members = F.transform("nodes", lambda n, i: F.struct(n["row"].alias("row"), path(i).alias("path")))
    others = [c for c in higher.columns if c not in ("of_tree", "of_block", "rest")]
    return joined.select(F.explode(members).alias("m"), *others).select("m.row", "m.path", *others)


def build(leaves: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to each row of ``leaves``.

    The digests in ``leaf`` form one tree per value of ``tree`` (null is a value), ascending by
    ``order`` and, among equals, by digest.  The trees' roots, ascending by ``tree`` with null
    first, form the last tree.  ``path`` lists what lies left and right of the row's node on
    each level (see `refold`).  Without rows there is no root.  Columns of these names are replaced.
    """
    leaves = leaves.drop("subroot", "root", "path")
    position, total = fresh(leaves, "position"), fresh(leaves, "total")
    ordered = running_total(leaves, [tree], [order, leaf], F.lit(1), position, total)
    named = {"tree": F.col(tree), "position": F.col(position), "total": F.col(total), "digest": F.col(leaf), "row": F.struct(*leaves.columns)}
    nodes = ordered.select(*[c.alias(n) for n, c in named.items()])

    def over_trees(roots: DataFrame) -> DataFrame:
        row = F.struct("tree", "position", F.col("digest").alias("subroot"))
        trees = running_total(roots.select("tree", "digest", row.alias("row")), [], ["tree"], F.lit(1), "position", "total")
        one = trees.select(F.lit(0).alias("tree"), "position", "total", "digest", "row")
        climbed = _climb(one, _largest(one), lambda top: top.select(F.struct("tree", "position").alias("row"), F.array().cast(PATH).alias("path"), F.col("digest").alias("root")))
        return climbed.withColumn("subroot", F.col("row.subroot"))

    return _climb(nodes, _largest(nodes), over_trees).select("row.*", "subroot", "root", "path")


PATH = "array<struct<left: string, right: string>>"


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("total")).first()[0] or 0


def refold(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path: the manifest's root if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, p: F.sha2(F.concat(p["left"], node, p["right"]), 256))


def proof(path: Column) -> Column:
    """All digests of a path, level by level from left to right, as one string."""
    return F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), "")
