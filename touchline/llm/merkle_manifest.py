"""A manifest of hashes for a dataset: one root vouches for every row.

The rows of each group are the leaves of a tree, in the order of their keys. Every ``2**RUN_BITS``
neighbours have a common parent, the digest of theirs, and so on up to one digest for the group; the
digests of the groups are the leaves of one more tree, and its top is the root. Whoever knows the root can
check a single row with the digests beside its path, its proof.

Proofs are made a block of neighbouring leaves at a time. Paths of neighbours soon meet, so a block needs
only the few nodes next to its own range on each level. It lists their places once for all its leaves,
fetches them in one join, works out everything above its own leaves from them, and then writes down the
proof of each leaf without asking for anything else.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.runtime import materialize, new_run_dir

#: Sixteen neighbours have a common parent.
RUN_BITS = 4
#: Blocks of 4,096 leaves are proved together.
BLOCK_BITS = 12
#: The number of the tree over the groups.
TOP = -1
#: Spark numbers the rows of a partition from its own number times this power of two.
_PARTITION_BITS = 33


@dataclass(frozen=True)
class Manifest:
    """``leaves``: a row's place among all, its ``tree``, its ``index`` there and the tree's ``last`` index,
    and the digests of the row as it was (``leaf``) and as it is claimed to be (``claimed``).
    ``nodes``: the ``digest`` at each ``index`` of each ``level`` of each ``tree``.
    ``root``: the digest of everything, None for an empty table."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its number of bytes, a colon and its text, or a dash if it is missing."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _above(place: Column, level: Column | int) -> Column:
    """The index on ``level`` of the node over a leaf."""
    return F.call_function("shiftright", place, F.lit(level * RUN_BITS) if isinstance(level, int) else level * RUN_BITS)


def _numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (group, key, leaf, claimed) with their tree, index and last index, without sorting a group in one task."""
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf"), F.col("claimed")]
    leaves = materialize(leaves, f"{folder}/digests")
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered = materialize(ordered, f"{folder}/ordered").withColumn("part", F.expr(f"shiftright(place, {_PARTITION_BITS})"))

    # A stretch is what one part holds of one group; a group is new where its first stretch lies.
    stretches = ordered.groupBy("part", "group").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("group")
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "*", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), (F.sum("rows").over(own) - 1).alias("last")
    )
    stretches = materialize(stretches, f"{folder}/stretches")
    new = F.col("start") == 0
    by_part = stretches.groupBy("part").agg(F.count_if(new).alias("groups"), F.count_if(~new).alias("continued"))
    earlier = F.coalesce(F.sum("groups").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_part = by_part.select("part", (earlier - F.col("continued") - 1).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part").orderBy(F.col("group").asc_nulls_first()))
    trees = stretches.withColumn("nth", nth).join(by_part, "part").select(
        "part", F.col("group").alias("name"), "first", "start", "last", (F.col("before") + F.col("nth")).alias("tree")
    )
    trees = materialize(trees, f"{folder}/trees")
    placed = ordered.join(trees, (ordered["part"] == trees["part"]) & ordered["group"].eqNullSafe(trees["name"]))
    index = (F.col("start") + F.col("place") - F.col("first")).alias("index")
    return placed.select("place", "group", "key", "tree", index, "last", "leaf", "claimed")


def _grown(nodes: DataFrame, highest: int | None, folder: str) -> DataFrame:
    """``nodes`` (tree, index, last, digest) and everything above them, level by level; ``highest`` is the greatest ``last``."""
    level, levels = 0, [nodes.withColumn("level", F.lit(0))]
    while (highest or 0) >> RUN_BITS * level:
        runs = levels[-1].where(_above(F.col("last"), level) > 0).groupBy("tree", _above(F.col("index"), 1).alias("index"))
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("index", "digest"))), lambda node: node["digest"])
        grown = runs.agg(F.max("last").alias("last"), F.sha2(F.array_join(ordered, ""), 256).alias("digest"))
        level += 1
        levels.append(materialize(grown, f"{folder}/level-{level}").withColumn("level", F.lit(level)))
    together = levels[0]
    for one in levels[1:]:
        together = together.unionByName(one)
    return together


def build_manifest(
    docs: DataFrame, fields: list[str], claimed: Column | None = None, group: str = "source", key: str = "doc_id"
) -> Manifest:
    """The manifest of ``docs`` over the columns ``fields``.

    ``claimed`` is the digest of a row in the state that is to be checked; without it, the rows are checked
    as they are. A missing group is a group and comes first, as does a missing key. Rows with one key are
    ordered by their digests, so neither the order of the rows nor their partitions change the root.
    """
    folder = new_run_dir(docs.sparkSession, "merkle-manifest")
    leaf = row_digest(*[docs[name] for name in fields])
    leaves = docs.select(docs[group].alias("group"), docs[key].alias("key"), leaf.alias("leaf"), (leaf if claimed is None else claimed).alias("claimed"))
    leaves = materialize(_numbered(leaves, folder), f"{folder}/leaves")
    most, trees = leaves.agg(F.max("last"), F.max("tree")).first()
    nodes = _grown(leaves.select("tree", "index", "last", F.col("leaf").alias("digest")), most, f"{folder}/nodes")
    tops = nodes.where(_above(F.col("last"), F.col("level")) == 0)
    tops = tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(trees).cast("long").alias("last"), "digest")
    top = _grown(materialize(tops, f"{folder}/groups"), trees, f"{folder}/top")
    root = top.where(_above(F.col("last"), F.col("level")) == 0).select("digest").first()
    return Manifest(leaves, nodes.unionByName(top), root and root["digest"])


def _missing(leaves: DataFrame) -> DataFrame:
    """The places of the nodes that each block lacks: on every level, what completes the runs at both ends of its range."""
    block = F.expr(f"shiftright(place, {BLOCK_BITS})").alias("block")
    own = leaves.groupBy(block, "tree").agg(F.min("index").alias("low"), F.max("index").alias("high"), F.max("last").alias("last"))
    groups = leaves.groupBy(block).agg(F.min("tree").alias("low"), F.max("tree").alias("high"))
    trees = leaves.agg(F.max("tree").alias("last"))
    ranges = own.unionByName(groups.join(F.broadcast(trees)).withColumn("tree", F.lit(TOP).cast("long")))
    level = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(63 // RUN_BITS)), lambda k: k)).alias("level", "_")
    ranges = ranges.select("*", level).where(_above(F.col("last"), F.col("level")) > 0)
    low, high, last = (_above(F.col(name), F.col("level")) for name in ("low", "high", "last"))
    ranges = ranges.select("block", "tree", "level", low.alias("low"), high.alias("high"), last.alias("last"))
    run = 1 << RUN_BITS
    begin, end = F.col("low") - F.col("low") % run, F.least(F.col("high") - F.col("high") % run + run - 1, F.col("last"))
    none = F.array().cast("array<bigint>")
    before = F.when(begin < F.col("low"), F.sequence(begin, F.col("low") - 1)).otherwise(none)
    after = F.when(end > F.col("high"), F.sequence(F.col("high") + 1, end)).otherwise(none)
    return ranges.select("block", "tree", "level", F.explode(F.concat(before, after)).alias("index"))


class _Block:
    """What one block of leaves knows of the trees."""

    def __init__(self, fetched: dict[tuple[int, int, int], str]):
        self.digests = fetched
        self.beside: dict[tuple[int, int, int], tuple[str, str]] = {}

    def run(self, tree: int, level: int, index: int, last: int) -> range:
        begin = index >> RUN_BITS << RUN_BITS
        return range(begin, min(begin + (1 << RUN_BITS), (last >> RUN_BITS * level) + 1))

    def derive(self, tree: int, indices: list[int], last: int) -> str:
        """Adds all nodes above ``indices`` of level 0, and returns the top one."""
        level = 0
        while last >> RUN_BITS * level:
            parents = sorted({index >> RUN_BITS for index in indices})
            for parent in parents:
                run = self.run(tree, level, parent << RUN_BITS, last)
                joint = "".join(self.digests[tree, level, k] for k in run)
                self.digests[tree, level + 1, parent] = hashlib.sha256(joint.encode()).hexdigest()
            indices, level = parents, level + 1
        return self.digests[tree, level, 0]

    def siblings(self, tree: int, level: int, index: int, last: int) -> tuple[str, str]:
        """The other digests of a node's run, those before it and those after it."""
        if (tree, level, index) not in self.beside:
            run = self.run(tree, level, index, last)
            before, after = range(run.start, index), range(index + 1, run.stop)
            self.beside[tree, level, index] = tuple("".join(self.digests[tree, level, k] for k in part) for part in (before, after))
        return self.beside[tree, level, index]

    def path(self, tree: int, index: int, last: int) -> list[tuple[str, str]]:
        steps, level = [], 0
        while last >> RUN_BITS * level:
            steps.append(self.siblings(tree, level, index >> RUN_BITS * level, last))
            level += 1
        return steps


def fold(digest: str, proof: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for before, after in proof:
        digest = hashlib.sha256(f"{before}{digest}{after}".encode()).hexdigest()
    return digest


def check_rows(manifest: Manifest, with_proofs: bool = False) -> DataFrame:
    """Every row's ``leaf``, ``subroot`` (its group's digest), ``proof_sha256`` and ``folded_root``, the root that
    follows from its claimed digest; ``verified`` says whether that is the manifest's root.

    On request also the ``proof``: on each level upwards the digests before and after the row's own path.
    An empty table gives an empty result.
    """
    leaves = manifest.leaves.withColumn("block", F.expr(f"shiftright(place, {BLOCK_BITS})"))
    missing = materialize(_missing(manifest.leaves), new_run_dir(leaves.sparkSession, "merkle-proofs"))
    fetched = missing.join(manifest.nodes, ["tree", "level", "index"]).select("block", "tree", "level", "index", "digest")
    trees = (manifest.leaves.agg(F.max("tree")).first()[0] or 0) if manifest.root else 0
    key, group = (manifest.leaves.schema[name].dataType.simpleString() for name in ("key", "group"))
    schema = f"key {key}, `group` {group}, leaf string, subroot string, proof_sha256 string, folded_root string"
    schema += ", proof array<struct<before: string, after: string>>" if with_proofs else ""

    def prove(own: pa.Table, others: pa.Table) -> pa.Table:
        block = _Block({(row["tree"], row["level"], row["index"]): row["digest"] for row in others.to_pylist()})
        rows = own.select(["tree", "index", "last", "leaf", "claimed"]).to_pylist()
        members: dict[int, list[int]] = {}
        for row in rows:
            block.digests[row["tree"], 0, row["index"]] = row["leaf"]
            members.setdefault(row["tree"], []).append(row["index"])
        last = {row["tree"]: row["last"] for row in rows}
        subroots = {tree: block.derive(tree, indices, last[tree]) for tree, indices in members.items()}
        block.digests.update({(TOP, 0, tree): digest for tree, digest in subroots.items()})
        block.derive(TOP, list(subroots), trees)
        upper = {tree: block.path(TOP, tree, trees) for tree in subroots}
        proofs = [block.path(row["tree"], row["index"], row["last"]) + upper[row["tree"]] for row in rows]
        joint = [hashlib.sha256("".join(map("".join, proof)).encode()).hexdigest() for proof in proofs]
        roots = [fold(row["claimed"], proof) for row, proof in zip(rows, proofs, strict=True)]
        columns = {"key": own["key"], "group": own["group"], "leaf": own["leaf"], "subroot": [subroots[row["tree"]] for row in rows]}
        columns |= {"proof_sha256": joint, "folded_root": roots}
        if with_proofs:
            columns["proof"] = pa.array([[{"before": a, "after": b} for a, b in proof] for proof in proofs], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        return pa.table(columns)

    checked = leaves.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(prove, schema)
    root = F.lit(manifest.root).cast("string")
    return checked.withColumn("root", root).withColumn("verified", F.col("folded_root") == root)


def lower_ascii(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all others as they are."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, capitals, capitals.lower())


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, tried on a copy in which every fifth row or so has lost its capital letters."""
    docs = tables.documents(spark, tables_dir)
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.when(touched, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    manifest = build_manifest(docs, fields, claimed=row_digest(*[F.col(name) for name in fields[:-1]], text))
    return check_rows(manifest).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
