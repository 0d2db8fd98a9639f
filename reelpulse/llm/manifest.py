"""Merkle manifest of a dataset: one root, and for every row a witness that leads to it.

Rows are leaves. Within a group (such as a language) they are appended in order
to a tree of runs of eight; the groups' roots are appended to one more tree. A
witness is attached to a subtree while it is open: when its run is complete,
the hashes of its siblings are added, and its parent carries the rest. Blocks of
512 leaves are built by tasks of their own, and their roots are appended like
leaves, level by level, so no task and not the driver sees a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.shared import stored

ARITY = 8
BLOCK_LEVELS = 3


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns: each as byte count, colon and value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    told = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


class Subtree:
    """A node with what is known of its witness: its siblings' hashes, then its parent."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str):
        self.digest = digest
        self.parent: Subtree | None = None

    def witness(self) -> Iterator[tuple[str, str]]:
        """Hashes to the left and right of the path, from this node upwards."""
        node = self
        while node.parent is not None:
            yield node.before, node.after
            node = node.parent


class AppendedTree:
    """A tree that grows by appending leaves; it holds at most one open run per level."""

    def __init__(self):
        self.open: list[list[Subtree]] = [[]]

    def append(self, digest: str) -> Subtree:
        leaf = Subtree(digest)
        self._add(leaf, 0)
        return leaf

    def _add(self, node: Subtree, level: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [node.digest for node in run]
        parent = Subtree(sha256("".join(digests).encode()).hexdigest())
        for at, node in enumerate(run):
            node.before, node.after, node.parent = "".join(digests[:at]), "".join(digests[at + 1:]), parent
        self._add(parent, level + 1)

    def close(self, levels: int | None = None) -> Subtree:
        """Complete the open runs, up to ``levels`` or until one node is left, and return the top."""
        level = 0
        while True:
            last = level == len(self.open) - 1 and len(self.open[level]) == 1 if levels is None else level == levels
            if last:
                return self.open[level][0]
            if self.open[level]:
                self._complete(level)
            level += 1


def _grown(nodes: pd.DataFrame, levels: int) -> tuple[list[Subtree], Subtree]:
    """The block's leaves with their witnesses inside the block, and its root."""
    tree = AppendedTree()
    leaves = [tree.append(digest) for digest in nodes["_digest"]]
    whole = nodes["_size"].iloc[0] <= ARITY**levels
    return leaves, tree.close(None if whole else levels)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_place`` (from 0) within ``_key`` by ``order``, and the key's ``_size``; no key needs one task."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = stored(rows.repartitionByRange(parts, "_key", *order).sortWithinPartitions("_key", *order)
                 .withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    cut = cut.withColumn("_part", F.shiftright("_at", 33))
    sizes = cut.groupBy("_key", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    key = Window.partitionBy("_key")
    earlier = F.sum("_rows").over(key.orderBy("_part")) - F.col("_rows")
    shifts = sizes.select(F.col("_key").alias("_key2"), F.col("_part").alias("_part2"),
                          (earlier - F.col("_first")).alias("_shift"), F.sum("_rows").over(key).alias("_size"))
    joined = cut.join(shifts, (F.col("_key") == F.col("_key2")) & (F.col("_part") == F.col("_part2")))
    return joined.withColumn("_place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_key2", "_part2", "_shift")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of nodes, from the leaves to one node for each key."""
    block = ARITY**levels

    def root(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_place")
        _, top = _grown(own, levels)
        first = own.iloc[0]
        return pd.DataFrame({"_key": [first["_key"]], "_place": [first["_place"] // block],
                             "_size": [-(-first["_size"] // block)], "_digest": [top.digest]})

    tables = [nodes]
    most = nodes.agg(F.max("_size")).first()[0] or 0
    while most > 1:
        below = tables[-1].select("_key", "_place", "_size", "_digest", F.expr(f"_place div {block}").alias("_block"))
        roots = below.groupBy("_key", "_block").applyInPandas(
            root, "_key string, _place long, _size long, _digest string")
        tables.append(stored(roots, "manifest-roots"))
        most = -(-most // block)
    return tables


def _descend(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Extend the witnesses of the top nodes down to the leaves.

    ``tops`` has ``_key``, ``_place`` 0, the arrays ``before`` and ``after`` and
    the text columns that all leaves below inherit.
    """
    inherited = [c for c in tops.columns if c not in ("_key", "_place", "before", "after")]

    def extend(own: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_place")
        leaves, _ = _grown(own, levels)
        rest = parent.iloc[0]
        inside = [list(leaf.witness()) for leaf in leaves]
        before = [[*(left for left, _ in path), *rest["before"]] for path in inside]
        after = [[*(right for _, right in path), *rest["after"]] for path in inside]
        return own.assign(before=before, after=after, **{name: rest[name] for name in inherited})

    above = tops
    for nodes in reversed(tables[:-1]):
        nodes = nodes.withColumn("_block", F.expr(f"_place div {ARITY**levels}"))
        above = above.select("_key", F.col("_place").alias("_block"), "before", "after", *inherited)
        fields = [*nodes.schema.fields, *[above.schema[c] for c in ("before", "after", *inherited)]]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        above = nodes.groupBy("_key", "_block").cogroup(above.groupBy("_key", "_block")).applyInPandas(
            extend, schema).drop("_block")
    return above


def dataset_manifest(rows: DataFrame, leaf: str, group: str, order: str,
                     block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and the witness arrays ``before`` and ``after`` to every row.

    ``leaf`` is the column of the rows' hashes (see ``record_digest``). Rows are
    appended in ascending ``order`` within their ``group``, and the groups'
    roots in byte order of the group. A null group or order comes first; rows of
    equal order follow by their hash. Repeated rows are leaves of their own.
    Other columns are kept; those whose names clash with the added ones are
    replaced. An empty table gives an empty result.
    """
    added = ("subroot", "root", "before", "after")
    kept = [c for c in rows.columns if c not in added]
    packed = rows.select(*[F.col(f"`{c}`").alias(f"_column{at}") for at, c in enumerate(kept)],
                         F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("_key"),
                         F.col(f"`{order}`").alias("_order"), F.col(f"`{leaf}`").alias("_digest"))
    leaves = stored(packed, "manifest-leaves")
    trees = _climb(_placed(leaves, ["_order", "_digest"]), block_levels)
    roots = trees[-1].select(F.lit("").alias("_key"), F.col("_key").alias("_group"), "_digest")
    crown = _climb(_placed(roots, ["_group"]), block_levels)
    nothing = F.array().cast("array<string>")
    top = crown[-1].select("_key", "_place", nothing.alias("before"), nothing.alias("after"),
                           F.col("_digest").alias("root"))
    if len(crown) > 1:
        top = _descend(crown, top, block_levels)
    else:
        top = crown[0].select("_group", "_digest", F.col("_digest").alias("root"), nothing.alias("before"),
                              nothing.alias("after"))
    tops = top.select(F.col("_group").alias("_key"), F.lit(0).cast("long").alias("_place"), "before", "after",
                      F.col("_digest").alias("subroot"), "root")
    if len(trees) > 1:
        done = _descend(trees, tops, block_levels)
    else:
        done = trees[0].drop("_place").join(tops, "_key")
    return done.select(*[F.col(f"_column{at}").alias(c) for at, c in enumerate(kept)], "subroot", "root", "before", "after")


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf's hash and its witness lead to."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf, lambda known, step: F.sha2(
        F.concat(step["before"], known, step["after"]), 256))


def siblings_digest(before: Column, after: Column) -> Column:
    """SHA-256 over all hashes of a witness, upwards and from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), ""), 256)


RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def received_documents(documents: DataFrame, received_text: str = "received_text",
                       block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    ``received_text`` is the column with the text as received; the manifest is
    built over the original columns, grouped by ``lang``. ``verified`` tells
    whether the received record leads to the root.
    """
    received = [received_text if c == "text" else c for c in RECORD]
    leaves = documents.select("doc_id", "lang", record_digest(*RECORD).alias("leaf"),
                              record_digest(*received).alias("_received"))
    done = dataset_manifest(leaves, "leaf", "lang", "doc_id", block_levels).withColumn(
        "folded_root", folded(F.col("_received"), F.col("before"), F.col("after")))
    return done.select("doc_id", "leaf", "subroot", "root",
                       siblings_digest(F.col("before"), F.col("after")).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
