"""Merkle manifest of a corpus: a digest per document, a tree per source, one root for all.

Whoever holds the root can check any single document: its proof lists the digests beside the
path from the document's leaf to the root, and folding leaf and proof must give the root.

1. Every document becomes a leaf. Leaves are numbered within their source by one range
   partitioned sort, so a source with most of the documents is spread like any other.
2. Trees grow from groups of ``ARITY ** LEVELS`` consecutive nodes, ``LEVELS`` levels in one
   shuffle. The tops of the sources are the leaves of one more tree.
3. Proofs come from pointer jumping: every node knows a segment of siblings towards an
   ancestor. Joining the table with itself doubles the distance and appends the ancestor's
   segment, so a tree of height h takes log2(h) joins.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.llm.corpus import temporary_tables, written

ARITY = 3
LEVELS = 5
GROUP = ARITY ** LEVELS
#: The tree whose leaves are the tops of the sources.
TOP = -1
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest() -> Column:
    """SHA-256 of a document's fields, each as its length in bytes, ``:`` and its value, or ``-`` for NULL."""
    values = [F.col(name).cast("string") for name in FIELDS]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                              for v in values]))


def in_order(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``place``, the 0-based position in its group, and ``n``, the group's size.

    Rows are sorted over range partitions; only the counts per partition are added up.
    """
    rows = written(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_row", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    every = Window.partitionBy(group)
    parts = parts.select(group, "_part", "_first", F.sum("_rows").over(every).alias("n"), F.coalesce(F.sum("_rows").over(
        every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return rows.join(parts, [group, "_part"]).withColumn(
        "place", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_part", "_first", "_before")


def _height(n: str) -> Column:
    """Levels above the leaves of a tree with ``n`` leaves."""
    return F.size(F.filter(F.array(*[F.lit(ARITY ** k) for k in range(39)]), lambda power: power < F.col(n)))


def _parents(nodes: Column) -> Column:
    """Digests of the runs of ``ARITY`` consecutive nodes."""
    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(ARITY)), lambda first: _digest(
        F.array_join(F.transform(F.slice(nodes, first, ARITY), _hex), "")))


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees over ``leaves(tree, place, n, digest)``.

    Returns every node below a top as ``tree, level, place, is_last, before, after`` (the
    digests of its run before and after it; ``is_last``: its parent is the top), and the tops
    as ``tree, digest``.
    """
    nodes, tops, base = [], [], 0
    names = [f"level_{k}" for k in range(LEVELS + 1)]
    while True:
        groups = leaves.groupBy("tree", "n", F.floor(F.col("place") / GROUP).alias("group")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"]).alias(names[0]))
        for below, name in zip(names, names[1:]):
            groups = groups.withColumn(name, _parents(F.col(below)))
        groups = written(groups.withColumn("height", _height("n")), "manifest-levels")
        for k, name in enumerate(names[:-1]):
            here = groups.where(F.col("height") > k).select("tree", "group", "height", name, F.posexplode(name).alias("at", "digest"))
            turn = F.col("at") % ARITY
            nodes.append(here.select(
                "tree", F.lit(base + k).alias("level"), (F.col("group") * ARITY ** (LEVELS - k) + F.col("at")).alias("place"),
                (F.col("height") == k + 1).alias("is_last"), F.slice(name, F.col("at") - turn + 1, turn).alias("before"),
                F.slice(name, F.col("at") + 2, ARITY - 1 - turn).alias("after")))
        tops.append(groups.where(F.col("height") <= LEVELS).select(
            "tree", F.element_at(F.array(*names), F.col("height") + 1)[0].alias("digest")))
        leaves = groups.where(F.col("height") > LEVELS).select(
            "tree", F.col("group").alias("place"), F.ceil(F.col("n") / GROUP).alias("n"), F.col(names[-1])[0].alias("digest"))
        base += LEVELS
        if leaves.isEmpty():
            break
    every_node, every_top = nodes[0], tops[0]
    for more in nodes[1:]:
        every_node = every_node.union(more)
    for more in tops[1:]:
        every_top = every_top.union(more)
    return every_node, every_top


def _node(level, place) -> Column:
    """A node's number within its tree."""
    return F.col(place) * 64 + level


def _paths(nodes: DataFrame) -> DataFrame:
    """The siblings of every node up to the root, from ``nodes(tree, node, up_tree, up_node, path)``."""
    jumps = written(nodes, "manifest-jumps")
    while not jumps.where("up_node is not null").isEmpty():
        ahead = jumps.select(F.col("tree").alias("up_tree"), F.col("node").alias("up_node"), F.col("up_tree").alias("far_tree"),
                             F.col("up_node").alias("far_node"), F.col("path").alias("rest"))
        jumps = written(jumps.where("up_node is null").union(
            jumps.join(ahead, ["up_tree", "up_node"]).select("tree", "node", "far_tree", "far_node", F.concat("path", "rest"))),
            "manifest-jumps")
    return jumps.select("tree", "node", "path")


def manifest(docs: DataFrame) -> DataFrame:
    """Leaf, top of its source, root and proof of every row of ``docs(doc_id, source, lang, n_chars, text)``.

    Returns ``doc_id, leaf, subroot, root`` (digests in lower-case hexadecimal) and ``proof``,
    an array with one step per level: the digests ``before`` and ``after`` the path in its run.
    Other columns are not read. Rows with a NULL source form a source of their own, which
    comes first, and NULL fields differ from empty ones. Rows that repeat an id are leaves of
    their own, ordered by digest, as are rows without id, which come first. An empty table
    has an empty manifest.
    """
    with temporary_tables() as tables:
        leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("branch"),
                             leaf_digest().alias("digest"))
        leaves = in_order(leaves, "branch", ["doc_id", "digest"])
        trees = written(in_order(leaves.select("branch").distinct().withColumn("_all", F.lit(0)), "_all", ["branch"]).select(
            "branch", F.col("place").alias("tree"), F.col("n").alias("trees")), "manifest-trees")
        leaves = written(leaves.join(trees, "branch").select("doc_id", "digest", "tree", "trees", "place", "n"), "manifest-leaves")

        nodes, subroots = grow(leaves)
        subroots = written(subroots, "manifest-subroots")
        upper, root = grow(subroots.join(trees, "tree").select(
            F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("n"), "digest"))
        step = F.array(F.struct("before", "after")).alias("path")
        parent = (F.col("level") + 1 + 64 * F.floor(F.col("place") / ARITY)).alias("up_node")
        # the top of a source is a leaf of the upper tree; a lone source's top is the root
        lower = nodes.join(trees.select("tree", "trees"), "tree").select(
            "tree", _node(F.col("level"), "place").alias("node"), F.when(F.col("is_last"), TOP).otherwise(F.col("tree")).alias("up_tree"),
            F.when(~F.col("is_last"), parent).when(F.col("trees") > 1, F.col("tree") * 64).alias("up_node"), step)
        upper = upper.select("tree", _node(F.col("level"), "place").alias("node"), "tree",
                             F.when(~F.col("is_last"), parent).alias("up_node"), step)
        paths = _paths(lower.union(upper))

        alone = F.col("n") == 1
        found = leaves.select("doc_id", "digest", F.col("tree").alias("branch"), F.when(alone, TOP).otherwise(F.col("tree")).alias("tree"),
                              F.when(alone, F.col("tree")).otherwise(F.col("place")).alias("place")).withColumn("node", F.col("place") * 64)
        found = found.join(paths, ["tree", "node"], "left").join(
            subroots.select(F.col("tree").alias("branch"), F.col("digest").alias("subroot")), "branch")
        return tables.keep(written(found.select(
            "doc_id", _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
            _hex(root.select("digest").scalar()).alias("root"), F.coalesce("path", F.array().cast(paths.schema["path"].dataType)).alias("proof")),
            "manifest"))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in hexadecimal, from the leaf upwards and from left to right."""
    return F.array_join(F.transform(F.flatten(F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), _hex), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, s: F.sha2(F.concat(
        F.array_join(F.transform(s["before"], _hex), ""), below, F.array_join(F.transform(s["after"], _hex), "")), 256))


def verify(copy: DataFrame, of: DataFrame) -> DataFrame:
    """Hold a copy of the documents against their manifest ``of``.

    Returns the columns of the manifest with ``folded_root``, the root that the copy's document
    and the stored proof lead to, and ``verified``, whether it is the manifest's root. A
    document that the copy lacks has no folded root and is not verified; documents that the
    manifest lacks are left out. A repeated id is checked in every combination of its rows.
    """
    claims = copy.select(F.col("doc_id").alias("_id"), _hex(leaf_digest()).alias("_claim"))
    folded = of.join(claims, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn(
        "folded_root", F.when(F.col("_claim").isNotNull(), fold(F.col("_claim"), F.col("proof"))))
    return folded.select(*of.columns, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
