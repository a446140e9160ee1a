"""A Merkle tree over a dataset: one root digest vouches for every document.

Each document is a leaf. The leaves of a source form a tree in which every three neighbours
become one parent, and the sources' roots form a tree in the same way. Whoever knows the root can
check one document with its proof, the digests beside its path.

A parent keeps copies of its hash state from before each child. To check a changed document, its
parent's state from before that child is resumed with the new digest and the children to the
right, and so on upwards; nothing to the left is hashed again.

Trees are built in blocks of 6,561 neighbouring nodes, each eight levels high, so a source of any
size is spread over all tasks, and only digests are shuffled.

Nulls and odd rows: a null value is written as ``-`` and differs from an empty one. A null source
is a source of its own and comes first, as do null ids within a source. Rows with one id are
ordered by their digest. An empty table has no root and gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
BLOCK_LEVELS = 8
NODE = "tree bigint, at bigint, n bigint, digest string"
PATH = "array<struct<left:string,right:string>>"
SIDES = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(**values: Column | str) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else the UTF-8 length, a colon and the value."""
    text = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values.values()]
    said = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in text]
    return F.sha2(F.concat(*said), 256)


class Parent:
    """A parent's digest, and its hash state from before each of its children."""

    def __init__(self, children: list[bytes]):
        state, self.children, self.before = hashlib.sha256(), children, []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def with_child(self, slot: int, digest: bytes) -> bytes:
        """The parent's digest if the child at ``slot`` had this digest."""
        state = self.before[slot].copy()
        state.update(digest + b"".join(self.children[slot + 1:]))
        return state.hexdigest().encode()


def grow(digests: list[bytes], nodes_in_tree: int, levels: int = BLOCK_LEVELS) -> list[list[Parent]]:
    """The parents above neighbouring nodes, level by level, until the whole tree would have one node."""
    grown: list[list[Parent]] = []
    while nodes_in_tree > 1 and len(grown) < levels:
        parents = [Parent(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        grown.append(parents)
        digests, nodes_in_tree = [p.digest for p in parents], -(-nodes_in_tree // FANOUT)
    return grown


def _siblings(grown: list[list[Parent]], at: int) -> list[dict[str, str]]:
    """The digests left and right of a node's path through its block."""
    path = []
    for parents in grown:
        parent, slot = parents[at // FANOUT], at % FANOUT
        path.append({"left": b"".join(parent.children[:slot]).decode(), "right": b"".join(parent.children[slot + 1:]).decode()})
        at //= FANOUT
    return path


def _roots(levels: int):
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        n = block["n"][0].as_py()
        grown = grow([d.encode() for d in block["digest"].to_pylist()], n, levels)
        return pa.table({"tree": block["tree"][:1], "at": [block["at"][0].as_py() // FANOUT ** levels],
                         "n": [-(-n // FANOUT ** levels)], "digest": [grown[-1][0].digest.decode()]})
    return root


def _paths(levels: int):
    def paths(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        grown = grow([d.encode() for d in block["digest"].to_pylist()], block["n"][0].as_py(), levels)
        above = block["above"][0].as_py()
        own = pa.array([_siblings(grown, i) + above for i in range(len(block))], SIDES)
        return block.select(["tree", "at"]).append_column("path", own)
    return paths


def _folds(levels: int):
    def folds(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        digests, above = [d.encode() for d in block["digest"].to_pylist()], block["above"][0].as_py()
        grown = grow(digests, block["n"][0].as_py(), levels)
        upper = [(hashlib.sha256(p["left"].encode()), p["right"].encode()) for p in above]
        beside = "".join(p["left"] + p["right"] for p in above)
        proofs, folded = [], []
        for i, now in enumerate(block["now"].to_pylist()):
            at, now = i, now.encode()
            for parents in grown:
                now, at = parents[at // FANOUT].with_child(at % FANOUT, now), at // FANOUT
            for state, right in upper:
                state = state.copy()
                state.update(now + right)
                now = state.hexdigest().encode()
            folded.append(now.decode())
            mine = "".join(p["left"] + p["right"] for p in _siblings(grown, i))
            proofs.append(hashlib.sha256((mine + beside).encode()).hexdigest())
        return (block.select(["doc_id", "tree", "digest"]).append_column("proof_sha256", pa.array(proofs))
                .append_column("folded_root", pa.array(folded)))
    return folds


def numbered(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place within a tree from 0 by ``order``, and ``n``, the tree's rows.

    Rows are sorted over all tasks; places within a task follow from the rows before them.
    """
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = rows.repartitionByRange(int(parts), *tree, *order).sortWithinPartitions(*tree, *order)
    dealt = written(dealt.withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    dealt = dealt.withColumn("part", F.shiftright("row", 33))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in tree]
    all_of = Window.partitionBy(*[f"_{c}" for c in tree])
    runs = dealt.groupBy(*[F.col(c).alias(f"_{c}") for c in tree], F.col("part").alias("_part")).agg(F.min("row").alias("_first"), F.count("*").alias("_rows"))
    runs = (runs.withColumn("n", F.sum("_rows").over(all_of))
            .withColumn("_ahead", F.sum("_rows").over(all_of.orderBy("_part")) - F.col("_rows")))
    on = dealt["part"] == runs["_part"]
    for condition in same:
        on = on & condition
    return dealt.join(runs, on).withColumn("at", F.col("row") - F.col("_first") + F.col("_ahead")).select(*rows.columns, "at", "n")


def verified_documents(docs: DataFrame, now: str = "leaf_now", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check documents against the tree over their recorded digests.

    ``docs``: ``doc_id``, ``source``, the recorded ``leaf`` and in column ``now`` the digest of the
    document as it is found today. Returns per document ``leaf``, its source's ``subroot``, the
    ``root``, ``proof_sha256`` over the digests beside its path, the ``folded_root`` that today's
    digest leads to, and whether that is the root (``verified``).
    """
    width = FANOUT ** levels
    rows = numbered(docs.select("doc_id", "source", F.col("leaf").alias("digest"), F.col(now).alias("now")), ["source"], ["doc_id", "digest", "now"])
    sources = rows.select("source").distinct().withColumn("all", F.lit(0))
    sources = numbered(sources, ["all"], ["source"]).select(F.col("source").alias("_source"), F.col("at").alias("tree"))
    leaves = written(rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "now", "tree", "at", "n", "digest"), "manifest-leaves")

    block = F.floor(F.col("at") / width).alias("block")

    def up(nodes: DataFrame) -> DataFrame:
        """Block roots; trees that already are one node stay as they are."""
        roots = nodes.where("n > 1").groupBy("tree", block).applyInArrow(_roots(levels), NODE)
        return written(roots.unionByName(nodes.where("n = 1").select("tree", "at", "n", "digest")), "manifest-nodes")

    def climb(nodes: DataFrame) -> list[DataFrame]:
        steps = [nodes]
        while not steps[-1].where("n > 1").isEmpty():
            steps.append(up(steps[-1].select("tree", "at", "n", "digest")))
        return steps

    def beneath(nodes: DataFrame, paths: DataFrame) -> DataFrame:
        """``nodes`` with the path above their block's root."""
        above = paths.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("path").alias("above"))
        return nodes.join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("at") / width) == F.col("_at"))).drop("_tree", "_at")

    by_source = climb(leaves)
    subroots = by_source[-1]
    count = subroots.count()
    top = climb(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.lit(count).cast("bigint").alias("n"), "digest"))
    root = top[-1].select(F.col("digest").alias("root"))
    paths = top[-1].select("tree", "at", F.array().cast(PATH).alias("path"))
    for nodes in top[-2::-1]:
        paths = beneath(nodes, paths).groupBy("tree", block).applyInArrow(_paths(levels), f"tree bigint, at bigint, path {PATH}")
    paths = written(paths.select(F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path"), "manifest-paths")
    for nodes in by_source[-2:0:-1]:
        paths = written(beneath(nodes, paths).groupBy("tree", block).applyInArrow(_paths(levels), f"tree bigint, at bigint, path {PATH}"), "manifest-paths")
    kind = leaves.schema["doc_id"].dataType.simpleString()
    folded = beneath(leaves, paths).groupBy("tree", block).applyInArrow(
        _folds(levels), f"doc_id {kind}, tree bigint, digest string, proof_sha256 string, folded_root string")
    named = subroots.select("tree", F.col("digest").alias("subroot")).crossJoin(F.broadcast(root))  # the root is one row
    return folded.join(named, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
