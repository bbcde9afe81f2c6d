"""A uniform shuffle into shards of exact sizes, planned by a communication matrix.

The matrix says how many rows of each block go to each shard. It is drawn from the multivariate
hypergeometric law, which is how a uniform shuffle of the whole table would have split the blocks.
Rows are permuted inside their block, dealt to the shards by the counts, and permuted again inside
their shard. The result is a uniformly random order with shard sizes fixed beforehand.

The matrix is drawn from the top of a binary tree over the blocks: a node gives its left half a share
of every shard and its right half the rest. All draws are column expressions. Only row numbers take
part in the planning; the rows themselves are shuffled once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.runtime import materialize, new_run_dir

#: About how many rows a task permutes at once.
BLOCK_ROWS = 50_000
PLACE = ["shard", "slot"]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + value)


def _uniform(*parts: Column) -> Column:
    """A repeatable number in [0, 1) for the given values."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def hypergeometric(marked: Column, drawn: Column, population: Column, u: Column) -> Column:
    """How many of ``marked`` rows are among ``drawn`` rows taken from ``population``.

    This is the inverse of the distribution function at ``u``. Each count's weight follows from the
    one before by their ratio, over twelve standard deviations to either side of the mean.
    """
    size = F.greatest(population, F.lit(1)).cast("double")
    share = marked / size
    spread = F.sqrt(drawn * share * (1 - share) * (population - drawn) / F.greatest(size - 1, F.lit(1.0)))
    low = F.greatest(F.lit(0), drawn + marked - population, F.floor(drawn * share - 12 * spread - 12))
    high = F.least(drawn, marked, F.ceil(drawn * share + 12 * spread + 12))

    def next_weight(weight: Column, count: Column) -> Column:
        rest = F.greatest(population - marked - drawn + count + 1, F.lit(1)).cast("double")
        return weight * (marked - count) * (drawn - count) / ((count + 1) * rest)

    def total_weight(counts: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("weight"))
        return F.aggregate(
            counts,
            start,
            lambda a, k: F.struct((a["sum"] + a["weight"]).alias("sum"), next_weight(a["weight"], k).alias("weight")),
            lambda a: a["sum"],
        )

    def at_quantile(counts: Column, total: Column) -> Column:
        start = F.struct((u * total).alias("left"), F.lit(1.0).alias("weight"), F.element_at(counts, 1).alias("count"))
        return F.aggregate(
            counts,
            start,
            lambda a, k: F.when(a["left"] < 0, a).otherwise(
                F.struct(
                    (a["left"] - a["weight"]).alias("left"),
                    next_weight(a["weight"], k).alias("weight"),
                    k.alias("count"),
                )
            ),
            lambda a: a["count"],
        )

    counts = F.sequence(low.cast("long"), high.cast("long"))
    return tables.let(counts, lambda ks: tables.let(total_weight(ks), lambda total: at_quantile(ks, total)))


def _left_share(shares: Column, rows: Column, shards: int, node: list[Column]) -> Column:
    """How many rows of each shard come from the left half, which has ``rows`` of the node's rows."""

    def add(taken: Column, shard: Column) -> Column:
        draw = hypergeometric(
            F.element_at(shares, shard),
            rows - _total(taken),
            _total(F.slice(shares, shard, F.lit(shards))),
            _uniform(*node, shard),
        )
        return F.concat(taken, F.array(draw))

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.array().cast("array<bigint>"), add)


def communication_matrix(sizes: DataFrame, depth: int, shard_sizes: list[int], seed: int) -> DataFrame:
    """``block`` and ``shares``, its number of rows for each shard.

    ``sizes`` has (block, rows) for blocks from 0 to 2**depth - 1. Row sums equal the blocks' sizes and
    column sums equal ``shard_sizes``.
    """
    spark, shards = sizes.sparkSession, len(shard_sizes)
    whole = F.array(*[F.lit(size).cast("long") for size in shard_sizes])
    matrix = spark.range(1).select(F.lit(0).cast("long").alias("block"), whole.alias("shares"))
    for level in range(1, depth + 1):
        half = F.shiftright("block", depth - level)
        left = sizes.groupBy(half.alias("half")).agg(F.sum("rows").alias("rows")).where("half % 2 = 0")
        left = left.select((F.col("half") / 2).cast("long").alias("block"), "rows")
        node = [F.lit(seed), F.lit(level), F.col("block")]
        rows = F.coalesce("rows", F.lit(0).cast("long"))
        halves = matrix.join(left, "block", "left").select(
            "block", "shares", _left_share(F.col("shares"), rows, shards, node).alias("left")
        )
        matrix = halves.select(
            F.explode(
                F.array(
                    F.struct((F.col("block") * 2).alias("block"), F.col("left").alias("shares")),
                    F.struct(
                        (F.col("block") * 2 + 1).alias("block"),
                        F.zip_with("shares", "left", lambda all_rows, taken: all_rows - taken).alias("shares"),
                    ),
                )
            ).alias("node")
        ).select("node.*")
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 11, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and its ``slot`` there, gapless from 0.

    Shard sizes differ by one row at most. Every order of the rows is equally likely over the seeds.
    Rows are told apart by number, so missing values, repeated ids and repeated rows are dealt like
    any others. An empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "shard-shuffle")
    numbered = docs.select(tables.carried(docs, PLACE), F.monotonically_increasing_id().alias("number"))
    numbered = materialize(numbered, f"{folder}/rows")
    total = numbered.count()
    depth = max(0, (total // block_rows).bit_length())
    shard_sizes = [total // shards + (shard < total % shards) for shard in range(shards)]

    block = F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(1 << depth)).alias("block")
    keys = numbered.select("number", block)
    sizes = materialize(keys.groupBy("block").agg(F.count("*").alias("rows")), f"{folder}/block-sizes")
    matrix = materialize(communication_matrix(sizes, depth, shard_sizes, seed), f"{folder}/matrix")

    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda i: _total(F.slice("shares", F.lit(1), i)))
    inside_block = Window.partitionBy("block").orderBy(F.xxhash64("number", F.lit(seed + 1)), "number")
    dealt = (
        keys.withColumn("place", F.row_number().over(inside_block) - 1)
        .join(matrix.select("block", ends.alias("ends")), "block")
        .select(
            "number",
            F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
            F.xxhash64("number", F.lit(seed + 2)).alias("draw"),
        )
    )
    # Shards grow with the table, so their second permutation goes by parts of a shard: the draw picks
    # the part and the order in it.
    parts = 1 + total // shards // block_rows
    dealt = materialize(dealt.withColumn("part", F.pmod("draw", F.lit(parts))), f"{folder}/shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "part")
        .agg(F.count("*").alias("rows"))
        .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    inside_part = Window.partitionBy("shard", "part").orderBy("draw", "number")
    places = (
        dealt.withColumn("nth", F.row_number().over(inside_part) - 1)
        .join(starts, ["shard", "part"])
        .select("number", "shard", (F.col("start") + F.col("nth")).alias("slot"))
    )
    return numbered.join(places, "number").select("row.*", *PLACE)


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in 16 shuffled shards with as many rows each, with each text's size and checksum."""
    docs = tables.documents(spark, tables_dir)
    text = tables.utf8(docs["text"])
    measured = docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(measured).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
