"""Mixing sources to target weights by systematic sampling.

A source's target over its size is the number of copies expected of each of its documents. The
documents of a source stand in a line, shortest first; the expected copies add up along the line from
one random offset, and a document is emitted once for each whole number that the sum crosses. So
every document has the same chance, no document exceeds the copies expected by more than a
fraction, and the words taken come within about one long document of the target.

A document's place in the line comes from counts of parts of the line (a size class and a hash
bucket) and its place in its part, so no task has to sort a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.runtime import materialize, new_run_dir

#: About how many rows of a size class are put in order by one task.
PART_ROWS = 50_000
#: So many random offsets are tried for each source; the one whose words come nearest to the target is used.
OFFSETS = 16
MIX = ["size", "source_size", "target", "copies", "taken"]


def source_targets(totals: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``totals`` (source, source_size) with ``source_no`` and ``target``; one row per source.

    Sources share the sum of all sizes by weight. The weights repeat over the sources in code point
    order, with a missing source last. No target exceeds ``most`` times the source's size; what is
    cut off goes to the others by weight until none is above. With sources ordered by the
    share at which they are full, the common share per unit of weight is the largest of what each
    source would get if exactly those before it were full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    full = totals.withColumn("source_no", F.row_number().over(by_name) - 1).select(
        "*", weight.alias("weight"), (F.col("source_size") * most).alias("limit")
    )
    fills = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shares = full.withColumn("share", left / F.sum("weight").over(after))
    target = F.least("limit", F.max("share").over(everything) * F.col("weight"))
    return shares.select("source", "source_size", "source_no", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3.0,
    seed: int = 5,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Every row of ``docs`` with its ``size`` in words, its source's ``source_size`` and ``target``, the
    ``copies`` that the mix takes of it, and the words ``taken`` by them.

    A missing text has no words, and a missing source is a source. Documents without words in a source
    without words are not taken. Repeated rows are documents of their own. The same rows and seed
    give the same mix, whatever their order. An empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "source-mixing")
    sized = docs.select(
        tables.carried(docs, MIX),
        docs[source].alias("source"),
        F.size(tables.words(docs[text])).cast("long").alias("size"),
        F.xxhash64(docs[doc_id], docs[source], docs[text], F.lit(seed)).alias("draw"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows = tables.pinned(sized)
    sized = rows.drop("row")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(totals, weights, most), f"{folder}/targets")

    # Sizes with the same five leading binary digits make a class: two of a class differ by a sixteenth at most.
    places = F.greatest(F.lit(0), F.floor(F.log2(F.col("size") + 1)).cast("int") - 4)
    parts = 1 + sized.count() // part_rows
    line = sized.withColumn("class", F.expr("size") - F.pmod("size", F.pow(F.lit(2), places).cast("long")))
    line = line.withColumn("part", F.pmod("draw", F.lit(parts)))
    line = line.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))

    part = ["source_no", "class", "part"]
    before = Window.partitionBy("source_no").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = line.groupBy(*part).agg(F.count("*").alias("rows"))
    starts = starts.select(*part, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*part).orderBy("draw")
    placed = line.withColumn("nth", F.row_number().over(inside)).join(starts, part)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = placed.select(
        "number", "source_no", "size", "source_size", "target", expected.alias("expected"), (F.col("start") + F.col("nth")).alias("place")
    )
    placed = materialize(placed, f"{folder}/placed")

    def copies(attempt: int) -> Column:
        offset = F.pmod(F.xxhash64("source_no", F.lit(seed), F.lit(attempt)), F.lit(1 << 30)) / float(1 << 30)
        crossed = [F.floor(place * F.col("expected") + offset) for place in (F.col("place"), F.col("place") - 1)]
        return (crossed[0] - crossed[1]).cast("long")

    taken = placed.groupBy("source_no").agg(*[F.sum(copies(k) * F.col("size")).alias(f"taken_{k}") for k in range(OFFSETS)], F.max("target").alias("aim"))
    misses = F.array_sort(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("aim")).alias("miss"), F.lit(k).alias("attempt")) for k in range(OFFSETS)]))
    chosen = materialize(taken.select("source_no", misses[0]["attempt"].alias("attempt")), f"{folder}/offsets")
    attempts = F.array(*[copies(k) for k in range(OFFSETS)])
    placed = placed.join(chosen, "source_no").select("number", "source_size", "target", F.element_at(attempts, F.col("attempt") + 1).alias("copies"))
    return rows.join(placed, "number").select(
        "row.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    repeated = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return repeated.select(*[f"`{name}`" for name in docs.columns])


def documents_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of ``documents`` a mix with source weights 5, 2 and 1 takes."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
