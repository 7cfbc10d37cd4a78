"""A Merkle manifest of a dataset: one root digest that any row can be checked against.

Each row is a leaf.  The leaves of a group, such as a source, form a tree, in which
every three neighbours become the digest of their digests; the roots of all groups
form one more tree in the same way.  A row belongs to the dataset if its digest,
folded with its siblings' on the way up, gives the root.

The tree is stored as rows that are linked to their parent rows.  A row holds
``HEIGHT`` levels of nodes below one node, so that the way up has few steps.  A
recursive query takes every leaf up these rows, appends the siblings and folds the
digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesfloor.session import written

#: Levels of nodes between a stored row and its children, and how many children it can have.
HEIGHT = 5
CHILDREN = 3**HEIGHT

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

#: One step up: from a node to the one above the stored row that it is a child of.
#: A level is the digests of its nodes, 32 bytes each, from the left.
STEP = """
SELECT doc, parent AS node, parent_slot AS slot, up.digest, concat(siblings, up.siblings) AS siblings,
       coalesce(climb_subroot, node_subroot) AS subroot
FROM (
  SELECT c.doc, n.parent, n.parent_slot, c.siblings, c.subroot AS climb_subroot, n.subroot AS node_subroot,
         aggregate(
           n.levels,
           named_struct('at', c.slot, 'digest', c.digest, 'siblings', CAST('' AS BINARY)),
           (up, level) -> named_struct(
             'at', up.at div 3,
             'digest', unhex(sha2(lower(hex(concat(
               substring(level, (up.at - up.at % 3) * 32 + 1, up.at % 3 * 32),
               up.digest,
               substring(level, (up.at + 1) * 32 + 1, (2 - up.at % 3) * 32)))), 256)),
             'siblings', concat(
               up.siblings,
               substring(level, (up.at - up.at % 3) * 32 + 1, up.at % 3 * 32),
               substring(level, (up.at + 1) * 32 + 1, (2 - up.at % 3) * 32)))
         ) AS up
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
"""

FIRST_STEP = "WITH climb AS (SELECT * FROM {leaves})" + STEP

CLIMB = "WITH RECURSIVE climb AS (SELECT * FROM {start} UNION ALL" + STEP + """)
SELECT doc, subroot, siblings, digest FROM climb WHERE node IS NULL LIMIT ALL
"""


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values as text, each with its length in bytes; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def place_in_tree(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are dealt into ranges, so no tree is sorted by one task.
    """
    ranges = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    ranges = written(ranges, "manifest-ranges")
    tree = Window.partitionBy("tree")
    parts = ranges.groupBy("tree", "range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    parts = parts.select("tree", "range", F.sum("n").over(tree).alias("size"), before.alias("before"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1 + F.col("before")
    return ranges.join(parts, ["tree", "range"]).withColumn("place", place).drop("range", "before")


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def levels_above(nodes: pa.Array, sizes: pa.Array) -> pa.Array:
    """The levels from the given nodes up to the one node above them.

    ``sizes`` are those of the trees at the given level: a tree that is down to
    one node grows no further.
    """
    out = []
    for level, size in zip(nodes.to_pylist(), sizes.to_pylist()):
        levels = [level]
        while size > 1 and len(levels) <= HEIGHT:
            runs = (b"".join(level[i : i + 3]) for i in range(0, len(level), 3))
            level = [sha256(run.hex().encode()).digest() for run in runs]
            levels.append(level)
            size = -(-size // 3)
        out.append([b"".join(level) for level in levels])
    return pa.array(out, pa.list_(pa.binary()))


def node_name(layer: int, place: Column) -> Column:
    return F.concat(F.lit(f"{layer}/"), F.floor(place / CHILDREN), F.col("tree"))


def build_trees(leaves: DataFrame) -> DataFrame:
    """Rows for all nodes above the leaves: ``tree, place, digest, size``.

    The result has one row for each ``CHILDREN`` nodes of a layer, with ``top``,
    the digest of the node above them, and ``whole`` where that is a tree's root.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, layers, layer = leaves.select("tree", "place", "digest", "size"), [], 0
    while largest:
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        place = F.floor(F.col("place") / CHILDREN)
        rows = nodes.groupBy("tree", place.alias("place")).agg(children.alias("children"), F.max("size").alias("size"))
        rows = rows.select(
            "tree",
            "place",
            F.ceil(F.col("size") / CHILDREN).alias("size"),
            (F.col("size") <= CHILDREN).alias("whole"),
            levels_above("children", "size").alias("levels"),
        )
        rows = written(rows, f"manifest-layer-{layer}").withColumn("digest", F.element_at("levels", -1))
        named = rows.withColumns(
            {
                "node": F.concat(F.lit(f"{layer}/"), "place", "tree"),
                "parent": F.when(~F.col("whole"), node_name(layer + 1, F.col("place"))),
                "parent_slot": F.when(~F.col("whole"), F.col("place") % CHILDREN),
                # The last level is the node itself, which has siblings in the next row only.
                "levels": F.slice("levels", 1, F.size("levels") - 1),
            }
        )
        layers.append(named)
        nodes = rows.where(~F.col("whole")).select("tree", "place", "digest", "size")
        largest, layer = (-(-largest // CHILDREN) if largest > CHILDREN else 0), layer + 1
    out = layers[0]
    for named in layers[1:]:
        out = out.union(named)
    return out


def verify(docs: DataFrame, received: Column, fields: Sequence[str] = FIELDS, group: str = "source") -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each row against it.

    ``received`` is the copy's ``row_digest``.  Rows are in order of ``doc_id``
    within their ``group``, nulls first, and groups in order of their names' bytes.
    Returns ``doc_id, leaf, subroot, root, proof, folded_root, verified``: digests
    as lowercase hex, ``proof`` being that of all siblings from the leaf to the root.

    Nulls in any column count as a value of their own.  Rows that repeat an id are
    leaves of their own, in order of their digests.  Texts are only digested, never
    moved, so their length does not matter.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
        "doc_id",
        row_digest([F.col(f) for f in fields]).alias("digest"),
        received.alias("received"),
    )
    leaves = written(place_in_tree(written(leaves, "manifest-digests"), ["doc_id", "digest"]), "manifest-leaves")
    if leaves.isEmpty():
        digests = [F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof", "folded_root")]
        return leaves.select("doc_id", *digests, F.lit(True).alias("verified"))
    trees = build_trees(leaves)

    # The root of each group is a leaf of the uppermost tree, whose rows have no group in their names.
    subroots = trees.where("whole").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = written(place_in_tree(subroots, ["name"]), "manifest-subroots")
    top = build_trees(subroots)
    root = top.where("whole").first()["digest"].hex()
    above, slot = node_name(0, F.col("place")), F.col("place") % CHILDREN
    links = subroots.select(F.col("name").alias("tree"), above.alias("above"), slot.alias("slot"))
    columns = ["node", "parent", "parent_slot", "levels", "subroot", "lowest"]
    lowest, none = F.col("node").startswith("0/"), F.lit(None).cast("binary")
    inner = trees.where("not whole").withColumns({"subroot": none, "lowest": lowest})
    whole = trees.where("whole").join(links, "tree").withColumns(
        {"parent": F.col("above"), "parent_slot": F.col("slot"), "subroot": F.col("digest"), "lowest": lowest}
    )
    nodes = inner.select(columns).union(whole.select(columns))
    nodes = nodes.union(top.withColumns({"subroot": none, "lowest": F.lit(False)}).select(columns))
    starts = leaves.select(
        F.struct("doc_id", F.col("digest").alias("leaf")).alias("doc"),
        node_name(0, F.col("place")).alias("node"),
        (F.col("place") % CHILDREN).alias("slot"),
        F.col("received").alias("digest"),
        F.lit(b"").alias("siblings"),
        none.alias("subroot"),
    )
    # The rows above the lowest are so few that Spark can often send them to all leaves instead of the reverse.
    start = written(spark.sql(FIRST_STEP, leaves=starts, nodes=nodes.where("lowest")), "manifest-first-step")
    climbed = spark.sql(CLIMB, start=start, nodes=written(nodes.where("not lowest"), "manifest-upper-nodes"))
    text = lambda digest: F.lower(F.hex(digest))
    return climbed.select(
        "doc.doc_id",
        text("doc.leaf").alias("leaf"),
        text("subroot").alias("subroot"),
        F.lit(root).alias("root"),
        F.sha2(text("siblings"), 256).alias("proof"),
        text("digest").alias("folded_root"),
        (text("digest") == root).alias("verified"),
    )
