"""Proofs that documents belong to a published corpus, by hash trees.

Every document is a leaf.  The leaves of one part of the corpus, such as a
language, form a tree in which up to eight neighbours share a parent; the
roots of the parts form a tree of their own, whose root stands for the
corpus.  What stands beside a document on the way up proves it: whoever
holds the root can check the document against it without the others.

A superblock holds 4096 neighbouring nodes.  On the way up a task reduces
each superblock to one node, so that little is passed on.  On the way down
the nodes are cogrouped by superblock with the outer nodes that their
proofs need, and the task that has both finishes the superblock: it
reduces it, joins inner and outer proofs and folds the documents into them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT = 8
LEVELS = 4  # inside a superblock

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_SIDES = "array<struct<left:string,right:string>>"
_OUTER = f"tree long, place long, subroot string, root string, proof {_SIDES}"


def leaf_hash(columns: Sequence[Column]) -> Column:
    """The hash of a row: each value after its length in bytes, ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def fold(node: str, proof: Sequence[Mapping[str, str]]) -> str:
    """The root that ``node`` leads to with what stands on either side of it."""
    for sides in proof:
        node = _hash(sides["left"] + node + sides["right"])
    return node


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: Sequence[str], size: int, levels: int) -> Iterator[Sequence[str]]:
    """The nodes of a superblock level by level, its one outcome last.

    ``size`` is the number of such nodes in the whole tree.
    A tree with a single superblock ends where one node is left; in larger
    trees all superblocks have the same number of levels.
    """
    yield nodes
    for _ in range(levels):
        if size <= FAN_OUT ** levels and len(nodes) == 1:
            return
        nodes = [_hash("".join(nodes[i:i + FAN_OUT])) for i in range(0, len(nodes), FAN_OUT)]
        yield nodes


def _inner_proofs(nodes: Sequence[str], size: int, levels: int) -> list[list[dict[str, str]]]:
    proofs = [[] for _ in nodes]
    *below, _ = _levels(nodes, size, levels)
    for up, level in enumerate(below):
        width = FAN_OUT ** up
        for at in range(len(level)):
            first = at - at % FAN_OUT
            sides = {"left": "".join(level[first:at]),
                     "right": "".join(level[at + 1:first + FAN_OUT])}
            for proof in proofs[at * width:(at + 1) * width]:
                proof.append(sides)
    return proofs


def _planted(rows: DataFrame, part: str, order_by: Sequence[str]) -> DataFrame:
    """``rows`` with ``tree``, ``place`` and ``size``: a tree for each value of ``part``.

    Trees are numbered in the order of their parts, NULL first.
    """
    # Rows lie in order in ranges, and their numbers ascend within and across these.
    rows = (rows.repartitionByRange(part, *order_by).sortWithinPartitions(part, *order_by)
            .withColumn("_at", F.monotonically_increasing_id())
            .withColumn("_range", F.shiftright("_at", 33)).checkpoint())
    # Each part lies in neighbouring ranges, so this has few more rows than there are ranges or parts.
    pieces = rows.groupBy(F.col(part).alias("_part"), F.col("_range").alias("_piece")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_part")
    before = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        "_part", "_piece", F.min("_first").over(whole).alias("tree"),
        F.sum("_rows").over(whole).alias("size"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (rows.join(pieces, F.col(part).eqNullSafe(F.col("_part"))
                      & (F.col("_range") == F.col("_piece")))
            .withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_range", "_part", "_piece", "_shift"))


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FAN_OUT ** levels).alias("block")


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, what their superblocks reduce to, and so on up to one node for each tree."""
    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        size = int(group["size"].iloc[0])
        *_, (node,) = _levels(group["node"].tolist(), size, levels)
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "place": group["block"].iloc[:1],
                             "size": -(-size // FAN_OUT ** levels), "node": node})

    found = [nodes]
    while (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        found.append(found[-1].select("tree", "place", "size", "node", _block(levels))
                     .groupBy("tree", "block")
                     .applyInPandas(reduce, "tree long, place long, size long, node string")
                     .checkpoint())
    return found


def _finish(nodes: DataFrame, outer: DataFrame, levels: int, kept: Sequence[str] = ()) -> DataFrame:
    """Each of ``nodes`` with its whole proof, given those of the superblocks.

    ``kept`` names further columns of ``nodes`` to return; the hashes in one
    named ``received`` are folded into ``folded_root``.
    """
    folds = "received" in kept
    schema = (_OUTER + "".join(f", {c} {nodes.schema[c].dataType.simpleString()}" for c in kept)
              + ", folded_root string" * folds)

    def finish(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group, above = group.sort_values("place"), above.iloc[0]
        rest = [{side: x[side] for side in ("left", "right")} for x in above["proof"]]
        proofs = [inner + rest for inner in _inner_proofs(
            group["node"].tolist(), int(group["size"].iloc[0]), levels)]
        out = group[["tree", "place", *kept]].assign(
            subroot=above["subroot"], root=above["root"], proof=proofs)
        return out.assign(folded_root=list(map(fold, out["received"], proofs))) if folds else out

    used = dict.fromkeys(["tree", "place", "size", "node", *kept])
    return (nodes.select(*used, _block(levels)).groupBy("tree", "block")
            .cogroup(outer.withColumn("block", F.col("place")).groupBy("tree", "block"))
            .applyInPandas(finish, schema))


def prove_documents(docs: DataFrame, received: Mapping[str, Column] | None = None,
                    columns: Sequence[str] = COLUMNS, part: str = "lang",
                    doc_id: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """Per row of ``docs``: its hashes, its proof, and whether a received copy passes it.

    Returns ``doc_id``, ``leaf``, ``subroot`` of its part, ``root`` of the
    corpus, ``proof`` (what stands left and right on each level, from
    below), ``folded_root``, to which the received copy leads, and
    ``verified``, true if that is ``root``.  ``columns`` are those that a
    leaf covers; ``received`` gives the ones in which copies may differ.
    A superblock has ``levels`` levels.

    NULL is a value of its own in every column, and a part of its own.
    Leaves ascend by ``doc_id``, NULL first, and by their hashes where ids
    repeat.  An empty table has no rows and no root.
    """
    own = {c: F.col(f"`{c}`") for c in columns}
    leaves = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{part}`").alias("part"),
        leaf_hash(list(own.values())).alias("node"),
        leaf_hash(list({**own, **(received or {})}.values())).alias("received")).checkpoint()
    parts = _grown(_planted(leaves, "part", ["doc_id", "node"]), levels)
    subroots = parts[-1].select(F.col("tree").alias("of"), "node", F.lit(0).alias("all"))
    forest = _grown(_planted(subroots, "all", ["of"]), levels)

    outer = forest[-1].select(
        F.col("tree").alias("tree"), F.col("place").alias("place"), F.lit("").alias("subroot"),
        F.col("node").alias("root"), F.array().cast(_SIDES).alias("proof"))
    for nodes in forest[-2:0:-1]:
        outer = _finish(nodes, outer, levels)
    outer = _finish(forest[0], outer, levels, ["of", "node"])
    outer = outer.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"),
                         F.col("node").alias("subroot"), "root", "proof").checkpoint()
    for nodes in parts[-2:0:-1]:
        outer = _finish(nodes, outer, levels)
    proved = _finish(parts[0], outer, levels, ["doc_id", "node", "received"])
    return proved.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof",
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
