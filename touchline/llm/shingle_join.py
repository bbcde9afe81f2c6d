"""Documents linked by the Jaccard similarity of their word runs, with a token-group matrix.

The tokens of a document are its distinct runs of five words. Two documents link if they share at
least three quarters of the tokens that either has. The result is exact; every step below only skips
pairs that cannot link.

1. Documents with equal token sets become one node.
2. A node that links to another shares at least three quarters of its tokens with it. So among its
   ``SCREEN`` smallest token hashes, at most a quarter of all its tokens may be its own alone. Most
   documents fail this and leave at once.
3. The rest are partitioned into groups of similar documents. Documents with the same smallest hash,
   are compared with one of them as the leader, and those that link form a group. Each of several hash
   functions picks its own leaders at random, so members that miss one leader meet another.
4. The matrix holds the union of each group's tokens. A document's overlap with the unions of other
   groups bounds its similarity to every member that is as large or larger; smaller members ask in
   their turn. A group asks once for all its members. Only groups that the bound allows are opened,
   and documents are compared with members.
5. Links are joined into components.

Before tokens are shuffled in step 2, each task reduces a token to two of the documents that have it,
so a passage shared by any part of the table stays small. Texts are never shuffled: those that step 2 leaves
are picked where they lie. Their token sets are dealt by node once, and later steps bring what they know of
a node to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from touchline.llm import tables
from touchline.llm.batches import text_slices
from touchline.llm.components import connected_components
from touchline.llm.shingles import mixed, shingle_sets
from touchline.runtime import materialize, new_run_dir

WIDTH = 5
#: Similarity from which documents link, in hundredths.
SIMILAR = 75
#: Share of a document's tokens, smallest hashes first, that the first screening looks at, in hundredths.
SCREEN = 40
#: Hash functions that propose groups.
PROPOSALS = 8
#: About how many members of a group are compared at once.
BLOCK_MEMBERS = 500
#: About how many tokens one task of the screening compares.
BUCKET_TOKENS = 2_000_000
#: Bytes of text whose tokens a Python worker holds at once; a longer text is held by itself.
HELD_BYTES = 4 << 20
LINKS = ["n_shingles", "component_id", "first"]
_SIZES = [T.StructField(name, T.LongType()) for name in ("size", "digest", "check")]


def _alone(size: str) -> str:
    """SQL for the most tokens of a linked document that its partner may lack."""
    return f"floor({size} * {100 - SIMILAR} / 100)"


def _alone_in_smaller(size: str) -> str:
    """The same for a partner that has as many tokens or more, which must then be nearly all of these."""
    return f"floor({size} * {100 - SIMILAR} / {100 + SIMILAR})"


def _largest_partner(size: str, overlap: str) -> str:
    """The most tokens that a linked document can have if at most ``overlap`` are shared."""
    return f"floor({overlap} * {100 + SIMILAR} / {SIMILAR}) - {size}"


def _screened(size: int) -> int:
    return -(-size * SCREEN // 100)


def _least_shared(size: str) -> str:
    """SQL for how many of its screened tokens a linked document shares with others' screened ones.

    Of three tokens two are screened, but a partner with a fourth may screen that and only one of the two.
    """
    return f"if({size} = 3, 1, ceil({size} * {SCREEN} / 100) - {_alone(size)})"


def _digest(tokens: np.ndarray) -> tuple[int, int]:
    """Two signed 64-bit sums that tell token sets apart."""
    return tuple(int(mixed(tokens, seed).sum(dtype=np.uint64).astype(np.int64)) for seed in (1, 2))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Appends to each row the size and digest of its text's token set."""
    for batch in batches:
        found = [(len(tokens), *_digest(tokens)) for tokens in shingle_sets(batch.column("text"), WIDTH)]
        columns = [pa.array(values, pa.int64()) for values in (zip(*found, strict=True) if found else [[]] * 3)]
        kept = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns], [*kept, "size", "digest", "check"])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of equal values."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(values)))


def _screening_tokens(buckets: int):
    """Sends each batch's screened tokens to ``buckets`` by hash, packed, with at most two owners each."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=HELD_BYTES):
            known, tokens = {}, []
            for own in shingle_sets(batch.column(0), WIDTH):
                digest = _digest(own)[0]
                if len(own) and digest not in known:
                    known[digest] = len(known)
                    tokens.append(own[: _screened(len(own))])
            if not tokens:
                continue
            digests = np.fromiter(known, np.int64, len(known))
            owners = np.repeat(np.arange(len(tokens)), [len(own) for own in tokens])
            values = np.concatenate(tokens)
            order = np.argsort(values, kind="stable")
            values, owners = values[order], owners[order]
            first, length = _runs(values)
            place = np.arange(len(values)) - np.repeat(first, length)
            known_shared = np.bincount(owners[place > 1], minlength=len(tokens))
            values, owners = values[place < 2], owners[place < 2]
            # Hashes are spread evenly over a document's smallest ones only after mixing them again.
            spread = mixed(values, 3)
            bucket = (spread >> np.uint64(32)) % np.uint64(buckets)
            order = np.lexsort((owners, bucket))
            bucket, packed, owners = bucket[order], spread[order].astype(np.uint32), owners[order]
            rows = []
            for start, count in zip(*_runs(bucket), strict=True):
                who, each = _runs(owners[start : start + count])
                names = digests[owners[start + who]]
                rows.append((int(bucket[start]), packed[start : start + count].tobytes(), names.tobytes(), each.astype("<i4").tobytes()))
            some = np.flatnonzero(known_shared)
            rows.append((-1 - int(digests[0] % buckets), b"", digests[some].tobytes(), known_shared[some].astype("<i4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["bucket", "tokens", "owners", "counts"])

    return send


def _shared_tokens(sent: pa.Table) -> pa.Table:
    """How many of a bucket's tokens each owner shares with another one."""
    if sent.column("bucket")[0].as_py() < 0:
        owners = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in sent.column("owners")])
        counts = np.concatenate([np.frombuffer(x.as_py(), "<i4") for x in sent.column("counts")])
        return pa.table({"digest": owners, "shared": counts.astype(np.int64)})
    tokens = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in sent.column("tokens")])
    owners = np.concatenate(
        [
            np.repeat(np.frombuffer(o.as_py(), np.int64), np.frombuffer(c.as_py(), "<i4"))
            for o, c in zip(sent.column("owners"), sent.column("counts"), strict=True)
        ]
    )
    order = np.lexsort((owners, tokens))
    tokens, owners = tokens[order], owners[order]
    first, length = _runs(tokens)
    several = np.repeat(owners[first] != owners[first + length - 1], length)
    # A set that came from two tasks counts its token once.
    again = np.append(False, (tokens[1:] == tokens[:-1]) & (owners[1:] == owners[:-1])) if len(tokens) else several
    found, shared = np.unique(owners[several & ~again], return_counts=True)
    return pa.table({"digest": found, "shared": shared.astype(np.int64)})


def _token_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's tokens as packed bytes, with the smallest under each of the proposing hash functions."""
    for batch in text_slices(batches, most=HELD_BYTES):
        tokens = list(shingle_sets(batch.column("text"), WIDTH))
        least = [[int(mixed(own, 10 + k).min().astype(np.int64)) for k in range(PROPOSALS)] for own in tokens]
        columns = [batch.column("node"), pa.array([len(own) for own in tokens], pa.int64())]
        columns += [pa.array([own.tobytes() for own in tokens], pa.binary()), pa.array(least, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "tokens", "least"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose token sets are similar enough."""
    for batch in batches:
        keep = []
        for mine, other in zip(batch.column("tokens_a"), batch.column("tokens_b"), strict=True):
            x, y = (np.frombuffer(value.as_buffer(), np.uint64) for value in (mine, other))
            both = np.intersect1d(x, y, assume_unique=True).size
            keep.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes that link; many pairs may have the same ``b``.

    The pairs are written first, so Spark knows their size: a small table of pairs goes to the token sets,
    and only the sets that it names are shuffled.
    """
    one, two = (sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}")) for x in "ab")
    close = pairs.join(one, "a").join(two, "b")
    close = close.where(f"100 * least(size_a, size_b) >= {SIMILAR} * greatest(size_a, size_b)").select("a", "b")
    close = materialize(close, f"{folder}/pairs")
    named = sets.join(close.select(F.col("b").alias("node")).distinct(), "node", "left_semi")
    mine = close.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("tokens_a")), "a")
    both = mine.join(named.select(F.col("node").alias("b"), F.col("tokens").alias("tokens_b")), "b")
    linked = both.select("a", "b", "tokens_a", "tokens_b").mapInArrow(_linked, "a long, b long")
    return materialize(linked, f"{folder}/links")


def _picked(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``number`` is in ``chosen``, without a shuffle of the rest.

    The chosen numbers go to all tasks as bitmaps, one bit for each document.
    """
    place = F.bitmap_bit_position("number")
    bitmaps = chosen.groupBy(F.bitmap_bucket_number("number").alias("range")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    placed = docs.withColumn("range", F.bitmap_bucket_number("number")).join(F.broadcast(bitmaps), "range")
    return placed.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)


def _candidates(docs: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """The token sets of all nodes that may link, by the screening of step 2, kept on disk and dealt by node."""
    total = nodes.agg(F.sum("size")).first()[0] or 0
    buckets = 1 + total * SCREEN // 100 // BUCKET_TOKENS
    buckets = max(buckets, docs.sparkSession.sparkContext.defaultParallelism)
    sent = docs.select("text").mapInArrow(
        _screening_tokens(buckets), "bucket long, tokens binary, owners binary, counts binary"
    )
    shared = sent.groupBy("bucket").applyInArrow(_shared_tokens, "digest long, shared long")
    shared = shared.groupBy("digest").agg(F.sum("shared").alias("shared"))
    may_link = nodes.join(shared, "digest").where(f"shared >= {_least_shared('size')}")
    chosen = materialize(may_link.select("number"), f"{folder}/chosen")
    texts = _picked(docs.select("number", "text"), chosen).select(F.col("number").alias("node"), "text")
    sets = texts.mapInArrow(_token_rows, "node long, size long, tokens binary, least array<long>")
    # With as many partitions as shuffles have, joins by node leave the sets where they are.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sets.repartition(partitions, "node").persist(StorageLevel.DISK_ONLY)


def _token_lists(sets: DataFrame) -> DataFrame:
    """One row for each node and token, with the node's group."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, group, tokens in zip(*(batch.column(n) for n in ("node", "group", "tokens")), strict=True):
                own = np.frombuffer(tokens.as_buffer(), np.int64)
                same = [np.full(len(own), value.as_py(), np.int64) for value in (node, group)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*same, own)], ["node", "group", "token"])

    return sets.select("node", "group", "tokens").mapInArrow(spread, "node long, group long, token long")


def _leader_links(sets: DataFrame, order: Column, folder: str, members: DataFrame | None = None) -> DataFrame:
    """Links of nodes to the first by ``order`` among those with the same smallest hash, for each function.

    With ``members``, only nodes of different groups are compared.
    """
    proposed = sets.select("*", F.posexplode("least").alias("function", "hash"))
    leaders = proposed.groupBy("function", "hash").agg(F.min_by("node", order).alias("b"), F.count("*").alias("n"))
    pairs = proposed.select("function", "hash", F.col("node").alias("a")).join(leaders.where("n > 1"), ["function", "hash"])
    # Two nodes may lead each other under different functions; they are compared once.
    both = [F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")]
    pairs = pairs.where("a <> b").groupBy(*both).agg(F.max("b").alias("b"))
    pairs = pairs.select(F.when(F.col("b") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("a"), "b")
    if members is not None:
        one, two = (members.select(F.col("node").alias(x), F.col("group").alias(f"group_{x}")) for x in "ab")
        pairs = pairs.join(one, "a").join(two, "b").where("group_a <> group_b").select("a", "b")
    return _verify(pairs, sets, folder)


def _members(sets: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Each node's group: those that links connect."""
    groups = connected_components(links, f"{folder}/components")
    named = sets.select("node", "size").join(groups, "node", "left")
    return materialize(named.select("node", "size", F.coalesce("component", "node").alias("group")), f"{folder}/members")


def _links(sets: DataFrame, folder: str) -> DataFrame:
    """Enough links between nodes to connect all that are connected by links."""
    at_random = F.struct(F.xxhash64("node", "function"), "node")
    links = _leader_links(sets, at_random, f"{folder}/leaders")
    members = _members(sets, links, f"{folder}/groups")

    # The matrix: which groups have a token. A token of one group alone can't link two groups.
    owned = _token_lists(sets.select("node", "tokens").join(members.select("node", "group"), "node"))
    spread = owned.groupBy("token").agg(F.min("group").alias("g1"), F.max("group").alias("g2"), F.count("*").alias("owners"))
    spread = materialize(spread.where("g1 <> g2").select("token", "owners"), f"{folder}/shared-tokens")
    shared = materialize(owned.select("node", "token").join(spread, "token"), f"{folder}/shared")
    # A document that links to another group shares at least three quarters of its own tokens with it. Most don't.
    counts = shared.groupBy("node").agg(F.count("*").alias("shared")).join(members.select("node", "size"), "node")
    counts = materialize(counts.where(f"100 * shared >= {SIMILAR} * size").select("node", "shared"), f"{folder}/shared-counts")

    # Those with the fewest tokens of their own are the most typical: they lead a second time.
    typical = F.struct(F.col("size") - F.col("shared"), "node")
    more = _leader_links(sets.join(counts, "node"), typical, f"{folder}/more-leaders", members)
    links = links.unionByName(more)
    members = _members(sets, links, f"{folder}/more-groups")
    shared = shared.join(members, "node").join(counts, "node")

    # Of a document's rarest tokens, one more than its partner may lack: at least one is in the partner's
    # group. Tokens of its own group alone are the rarest and come first, so only the rest are looked up.
    lacking = _alone_in_smaller("size")
    rarest = Window.partitionBy("node").orderBy("owners", "token")
    probes = shared.where(f"shared >= size - {lacking}").withColumn("rank", F.row_number().over(rarest))
    probes = probes.where(f"rank <= {lacking} + 1 - (size - shared)")
    # A group asks once for each token, on behalf of all members, however many copies it has.
    probes = probes.withColumn("partner", F.expr(_largest_partner("size", "shared")))
    probes = probes.groupBy("group", "token").agg(F.min("size").alias("size"), F.max("partner").alias("partner"))
    probes = materialize(probes, f"{folder}/probes")
    # A member can only link to documents of some sizes, given how many of its tokens other groups have.
    matrix = shared.join(probes.select("token").distinct(), "token").withColumn("reach", F.expr(_largest_partner("size", "shared")))
    matrix = matrix.groupBy("token", F.col("group").alias("other")).agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max("reach").alias("reach")
    )
    near = "group <> other and most >= size and reach >= size and least <= partner"
    reached = materialize(probes.join(matrix, "token").where(near).select("group", "other").distinct(), f"{folder}/reached")

    return links.unionByName(materialize(_open_groups(reached, members, sets, folder), f"{folder}/group-links"))


def _open_groups(reached: DataFrame, members: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Links between the groups that ``reached`` (``group``, ``other``) pairs up.

    The members of the smaller group are the queries. Both sides come in blocks, so a task holds a
    bounded part of a group, and a group's token sets travel once for each block of queries.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("n"))
    one, two = (sizes.select(F.col("group").alias(x), F.struct("n", F.col("group").alias("name")).alias(f"of_{x}")) for x in "ab")
    pairs = reached.select(F.col("group").alias("a"), F.col("other").alias("b"))
    pairs = pairs.join(one, "a").join(two, "b").select(
        F.least("of_a", "of_b").alias("asking"), F.greatest("of_a", "of_b").alias("host")
    )
    pairs = pairs.distinct().select("asking.name", F.col("host.name").alias("host"), F.col("host.n").alias("hosted"))
    queries = pairs.join(members.select(F.col("group").alias("name"), "node"), "name").select("host", "hosted", "node")
    hosts = queries.groupBy("host").agg(F.count("*").alias("queries"))

    def block(rows: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(rows) / BLOCK_MEMBERS)).cast("long")

    def blocks(rows: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(rows) / BLOCK_MEMBERS) - 1))

    asked = queries.join(hosts, "host").select("host", "node", block("queries").alias("part"), blocks("hosted").alias("block"))
    hosting = members.withColumnRenamed("group", "host").join(hosts, "host").join(sizes.withColumnRenamed("group", "host"), "host")
    hosting = hosting.select("host", "node", block("n").alias("block"), blocks("queries").alias("part"))
    asked, hosting = materialize(asked, f"{folder}/asked"), materialize(hosting, f"{folder}/hosting")
    keys = ["host", "part", "block"]
    # New names tell the two uses of the same tables apart.
    columns = [F.col(name).alias(name) for name in [*keys, "node", "tokens"]]
    asked, hosting = (rows.join(sets.select("node", "tokens"), "node").select(*columns) for rows in (asked, hosting))
    return asked.groupBy(*keys).cogroup(hosting.groupBy(*keys)).applyInArrow(_open_block, "a long, b long")


def _open_block(queries: pa.Table, members: pa.Table) -> pa.Table:
    """A link into the block for each query that has one; the block's members are connected already."""
    links = []
    if len(queries) and len(members):
        own = [np.frombuffer(x.as_py(), np.uint64) for x in members.column("tokens")]
        sizes = np.array([len(tokens) for tokens in own])
        order = np.argsort(every := np.concatenate(own), kind="stable")
        every, owner = every[order], np.repeat(np.arange(len(own)), sizes)[order]
        for node, value in zip(queries.column("node"), queries.column("tokens"), strict=True):
            tokens = np.frombuffer(value.as_py(), np.uint64)
            first, last = np.searchsorted(every, tokens, "left"), np.searchsorted(every, tokens, "right")
            # The bound: no member shares more than the union of all does.
            if 100 * np.count_nonzero(last > first) < SIMILAR * len(tokens):
                continue
            runs = last - first
            places = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first, runs)
            both = np.bincount(owner[places], minlength=len(own))
            similar = np.flatnonzero(100 * both >= SIMILAR * (len(tokens) + sizes - both))
            if len(similar):
                links.append((node.as_py(), members.column("node")[int(similar[0])].as_py()))
    return pa.table([pa.array(x, pa.int64()) for x in (zip(*links, strict=True) if links else ([], []))], ["a", "b"])


def _placed(docs: DataFrame, text: str, doc_id: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` (``row``, ``text``, ``number``), and for each number the columns of ``LINKS``."""
    folder = new_run_dir(docs.sparkSession, "shingle-join")
    work = f"{folder}/work"
    whole = docs.select(
        F.struct(docs[doc_id].alias("id"), *[docs[f"`{name}`"].alias(f"_{name}") for name in columns if name != text]).alias("row"),
        docs[text].alias("text"),
        F.monotonically_increasing_id().alias("number"),
    )
    whole = materialize(whole, f"{folder}/documents")
    measured = whole.select("number", F.col("row").getField("id").alias("id"), "text")
    members = measured.mapInArrow(
        _measure, T.StructType([measured.schema["number"], measured.schema["id"], *_SIZES])
    )
    members = materialize(members, f"{work}/sizes")
    same = ["size", "digest", "check"]
    nodes = members.where("size > 0").groupBy(*same).agg(F.min("number").alias("number"))
    nodes = materialize(nodes.withColumn("node", F.col("number")), f"{work}/nodes")

    sets = _candidates(whole, nodes, work)
    components = materialize(connected_components(_links(sets, work), f"{work}/components"), f"{work}/connected")
    placed = nodes.join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    placed = materialize(members.join(placed, same, "left").select("number", "id", "size", "component"), f"{folder}/placed")
    sets.unpersist()
    tables.remove_own(docs.sparkSession, work)
    leader = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "number")).alias("leader")
    leaders = placed.where("component is not null").groupBy("component").agg(leader)
    named = placed.join(leaders, "component", "left").select(
        "number",
        F.col("size").alias("n_shingles"),
        F.when(F.col("leader").isNull(), F.col("id")).otherwise(F.col("leader.id")).alias("component_id"),
        F.coalesce(F.col("leader.number") == F.col("number"), F.lit(True)).alias("first"),
    )
    return whole, named


def _returned(columns: list[str], text: str) -> list[Column]:
    return [F.col("text").alias(text) if name == text else F.col("row").getField(f"_{name}").alias(name) for name in columns]


def link_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with ``n_shingles``, its number of distinct word runs, ``component_id``, and ``first``.

    ``component_id`` is the smallest ``doc_id`` among all documents that can be reached over links, the
    document's own included, and ``first`` marks one row that has it. A text of one to four words has
    one run of all of them; texts without words, and missing texts, link with nothing. Repeated rows are
    linked like other equal texts. A missing id is larger than any other. ``columns`` limits the input
    columns returned. An empty table gives an empty result.
    """
    returned = [name for name in columns or docs.columns if name not in LINKS]
    whole, named = _placed(docs, text, doc_id, returned)
    return whole.join(named, "number").select(*_returned(returned, text), *LINKS)


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each component of similar documents, that with the smallest ``doc_id``.

    Rows, missing values and an empty table are treated as by ``link_similar``. Only the numbers of the rows
    that go are joined with the documents.
    """
    whole, named = _placed(docs, text, doc_id, docs.columns)
    kept = whole.join(named.where("not first").select("number"), "number", "left_anti")
    return kept.select(*_returned(docs.columns, text))


def documents_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of similar texts that each document of ``documents`` belongs to."""
    linked = link_similar(tables.documents(spark, tables_dir), columns=["doc_id"])
    return linked.select("doc_id", "n_shingles", "component_id")
