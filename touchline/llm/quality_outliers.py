"""Quality rules by robust multivariate outliers.

Each document gets a vector of transformed text statistics. For every language and source, the
minimum-covariance-determinant method finds the three quarters of the documents whose statistics are
packed most tightly, and takes its mean and covariance from them alone, so junk cannot widen the
norm that it is measured by. A document is rejected if its Mahalanobis distance from that norm is
too large.

The estimate starts from several guesses and improves each by concentration steps: measure all
distances, keep the nearest three quarters, estimate again. A step is two grouped aggregations that
Spark combines before the shuffle, over a narrow table of statistics. The guess with the smallest
determinant wins.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.runtime import materialize, new_run_dir

#: The statistics and the least spread (standard deviation) that counts as normal for each. Most
#: documents have no symbols or repeats at all; without a least spread, any would be an outlier.
LEAST_SPREAD = {
    "word_length": 0.35,  # code points in a word, on average
    "symbols": 0.1,  # square root of symbols for each word
    "repeated_lines": 0.12,  # share of lines that repeat an earlier one
    "repeated_words": 0.12,  # share of words in repeated three-word windows
    "capitals": 0.06,  # share of capital letters
}
NEAREST = 0.75
STEPS = 6
#: Squared distance beyond which a document is rejected: five standard deviations.
FARTHEST = 25.0
LEAST_WORDS = 50
RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more."""
    starts = F.sequence(F.lit(1), F.size(words) - 2)
    windows = F.transform(
        starts,
        lambda i: F.xxhash64(F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)),
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(ordered: Column) -> Column:
            same = lambda x, j: F.get(ordered, j)["h"].eqNullSafe(x["h"])
            twice = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(*[x["i"] + k for k in range(3)])))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(tables.let(placed, repeated))

    return F.when(F.size(words) < 4, 0).otherwise(tables.let(windows, covered)).cast("long")


def text_statistics(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` (any columns) with the counts that the rules use and ``line_count``, ``capital_count``."""
    whole = F.coalesce(docs[text], F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counts = tables.let(
        tables.words(whole),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )
    line_counts = tables.let(
        lines,
        lambda kept: F.struct(
            F.size(kept).cast("long").alias("lines"),
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("repeats"),
        ),
    )
    return docs.select(
        "*",
        counts.alias("_words"),
        line_counts.alias("_lines"),
        F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(whole, "\\P{Lu}+", "")).cast("long").alias("capital_count"),
    ).select(
        *docs.columns,
        "_words.*",
        F.col("_lines.lines").alias("line_count"),
        F.col("_lines.repeats").alias("n_dup_lines"),
        "n_symbols",
        "capital_count",
    )


def _vector() -> Column:
    words = F.greatest("n_words", F.lit(1))
    return F.array(
        F.col("word_chars") / words,
        F.sqrt(F.col("n_symbols") / words),
        F.col("n_dup_lines") / F.greatest("line_count", F.lit(1)),
        F.col("n_repeat_words") / words,
        F.col("capital_count") / F.greatest("word_chars", F.lit(1)),
    )


def _inverse(matrix: Column, size: int) -> Column:
    """``inverse`` and ``determinant`` of a positive definite matrix, swept pivot by pivot."""

    def sweep(state: Column, k: Column) -> Column:
        rows = state["inverse"]
        pivot_row = F.get(rows, k)
        pivot = F.get(pivot_row, k)

        def cell(i: Column, j: Column, value: Column, left: Column) -> Column:
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(value - left * F.get(pivot_row, j) / pivot)
            )

        swept = F.transform(rows, lambda row, i: F.transform(row, lambda value, j: cell(i, j, value, F.get(row, k))))
        return F.struct(swept.alias("inverse"), (state["determinant"] * pivot).alias("determinant"))

    start = F.struct(matrix.alias("inverse"), F.lit(1.0).alias("determinant"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), start, sweep)


def _norm(points: DataFrame, keys: list[str]) -> DataFrame:
    """Mean, inverse covariance and determinant of the vectors ``x`` for each of ``keys``."""
    size, least = len(LEAST_SPREAD), list(LEAST_SPREAD.values())
    x = [F.get("x", i) for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = points.groupBy(*keys).agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(size)],
        *[F.avg(x[i] * x[j]).alias(f"m{i}_{j}") for i, j in pairs],
    )

    def covariance(i: int, j: int) -> Column:
        i, j = min(i, j), max(i, j)
        spread = F.col(f"m{i}_{j}") - F.col(f"m{i}") * F.col(f"m{j}")
        return F.greatest(spread, F.lit(0.0)) + least[i] ** 2 if i == j else spread

    matrix = F.array(*[F.array(*[covariance(i, j) for j in range(size)]) for i in range(size)])
    mean = F.array(*[F.col(f"m{i}") for i in range(size)])
    return sums.select(*keys, mean.alias("mean"), _inverse(matrix, size).alias("spread")).select(
        *keys, "mean", "spread.*"
    )


def _distance() -> Column:
    """The squared Mahalanobis distance of ``x`` from a joined norm."""
    size = len(LEAST_SPREAD)
    off = [F.get("x", i) - F.get("mean", i) for i in range(size)]
    terms = [off[i] * off[j] * F.get(F.get("inverse", i), j) for i in range(size) for j in range(size)]
    return reduce(add, terms)


def robust_norms(points: DataFrame, folder: str) -> DataFrame:
    """The minimum-covariance-determinant norm of ``points`` (``peers``, ``x``) for each ``peers``."""
    size = len(LEAST_SPREAD)
    # First guesses: the least spread around the median, and the spread of everything around its mean.
    medians = points.groupBy("peers").agg(*[F.percentile_approx(F.get("x", i), 0.5).alias(f"x{i}") for i in range(size)])
    fixed = F.array(
        *[F.array(*[F.lit(1 / s**2 if i == j else 0.0) for j in range(size)]) for i, s in enumerate(LEAST_SPREAD.values())]
    )
    middle = F.array(*[F.col(f"x{i}") for i in range(size)])
    tight = medians.select("peers", F.lit(0).alias("guess"), middle.alias("mean"), fixed.alias("inverse"))
    wide = _norm(points, ["peers"]).select("peers", F.lit(1).alias("guess"), "mean", "inverse")
    norms = materialize(tight.unionByName(wide), f"{folder}/guesses")
    for step in range(STEPS):
        measured = points.join(norms.select("peers", "guess", "mean", "inverse"), "peers")
        measured = measured.select("peers", "guess", "x", _distance().alias("distance"))
        edges = measured.groupBy("peers", "guess").agg(F.percentile_approx("distance", NEAREST).alias("edge"))
        nearest = measured.join(edges, ["peers", "guess"]).where("distance <= edge")
        norms = materialize(_norm(nearest, ["peers", "guess"]), f"{folder}/norms-{step}")
    best = norms.groupBy("peers").agg(F.min_by(F.struct("mean", "inverse"), F.struct("determinant", "guess")).alias("norm"))
    return best.select("peers", "norm.*")


def judge_quality(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", columns: list[str] | None = None
) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed``, ``distance`` (squared) and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and those with over half their words in repeated
    three-word windows; they take no part in the norms. The others are kept if they are near the norm
    of their language and source. Missing texts have no words; a missing language or source is one of
    its own. ``columns`` limits the input columns returned. An empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "quality")
    returned = [name for name in columns or docs.columns if name not in RULES]
    rows = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in returned]).alias("row"),
        F.struct(docs[lang].alias("lang"), docs[source].alias("source")).alias("peers"),
        docs[text].alias("text"),
    )
    counted = text_statistics(rows, "text").drop("text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = tables.pinned(counted.withColumns({"base_failed": failed, "x": _vector()}))

    points = materialize(counted.where("not base_failed").select("peers", "x"), f"{folder}/points")
    norms = robust_norms(points, folder)
    judged = counted.join(norms, "peers", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(True))
    return judged.withColumn("kept", kept).select("row.*", *RULES)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules and lie near the norm of their language and source."""
    return judge_quality(docs).where("kept").select(*[f"`{name}`" for name in docs.columns])


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts and verdict of every document of ``documents``."""
    judged = judge_quality(tables.documents(spark, tables_dir), columns=["doc_id"])
    return judged.select("doc_id", *RULES)
