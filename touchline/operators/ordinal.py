"""Dense ordinals over a whole table without a single-partition window.

A window with no ``partitionBy`` sends every row to one task. ``shuffled_keys`` instead orders rows
by a seeded 64-bit hash, cuts the hash range into ``buckets`` ranges (the top bits of the hash),
counts each range, turns the counts into running offsets (a table of at most ``buckets`` rows,
broadcast by a proven size bound), and numbers rows inside each range with a window partitioned
by the range.

Repeated rows are first folded into one row with a copy count and expanded again at the end, so a
row repeated a third of the table is never sorted in one task: its ids are consecutive, cut into blocks
of at most ``BLOCK`` ids that are spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS_LOG2 = 12
#: Most ids of a repeated row that one array holds.
BLOCK = 65_536


def shuffled_keys(
    df: DataFrame,
    seed: int,
    salt: str,
    id_col: str = "surrogate_id",
    buckets_log2: int = DEFAULT_BUCKETS_LOG2,
) -> DataFrame:
    """Add ``id_col``: a repeatable random permutation of 0..n-1 over the n rows of ``df``.

    The permutation depends only on the seed, the salt and the row contents, not on input order
    or partitioning. Equal rows receive a consecutive block of ids; since they are equal, which
    copy holds which id is immaterial.
    """
    cols = df.columns
    folded = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    hashed = folded.withColumn(
        "_h", F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in cols])
    ).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - buckets_log2))
    in_bucket = Window.partitionBy("_bucket").orderBy("_h", *cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hashed = hashed.withColumn("_before", F.coalesce(F.sum("_copies").over(in_bucket), F.lit(0)))
    sizes = hashed.groupBy("_bucket").agg(F.sum("_copies").alias("_size"))
    # At most 2**buckets_log2 rows: a single ordered pass over the bucket sizes is cheap.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    placed = hashed.join(F.broadcast(offsets), "_bucket")
    start = (F.col("_offset") + F.col("_before")).cast("bigint")
    blocks = placed.select(*cols, start.alias("_start"), "_copies")
    for size in (BLOCK * BLOCK, BLOCK):
        numbers = F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_copies - 1) div {size}"))
        before = F.col("_block") * F.lit(size)
        blocks = blocks.withColumn("_block", F.explode(numbers)).select(
            *cols,
            (F.col("_start") + before).alias("_start"),
            F.least(F.lit(size).cast("bigint"), F.col("_copies") - before).alias("_copies"),
        )
    ids = F.sequence(F.col("_start"), F.col("_start") + F.col("_copies") - 1)
    return blocks.repartition("_start").select(*cols, F.explode(ids).alias(id_col))


def ordinal_within(
    df: DataFrame,
    group_cols: list[str],
    bucket_col: str,
    order_cols: list[str],
    position_col: str = "position",
) -> DataFrame:
    """Add ``position_col``: 1-based rank of each row within its group, ordered by ``bucket_col``
    then ``order_cols`` (a total order).

    ``bucket_col`` must lead the order (such as the date of a kickoff ordered by date and time).
    Rows are counted per (group, bucket); running offsets over those counts (one row per bucket)
    place each bucket, and rows are numbered inside their bucket. A group holding a third of all
    rows is therefore sorted bucket by bucket across many tasks, not in one.
    """
    keys = [*group_cols, bucket_col]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = df.withColumn("_n", F.row_number().over(within))
    return (
        numbered.join(offsets, keys, "left")
        .withColumn(position_col, (F.col("_offset") + F.col("_n")).cast("bigint"))
        .drop("_offset", "_n")
    )
