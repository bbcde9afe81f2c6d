"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Texts of one length start as a group. Each step reads the next run of bytes (the digit) of every document
still in a group with others and splits the groups by it. A document leaves as soon as it is alone,
or when its text has ended, in which case everyone left in its group has the same text. The digits
grow 32-fold from step to step, so the number of steps follows the logarithm of the longest text, and
nearly all documents leave after the first short digit. Texts are compared byte by byte; no digest
takes part.

A group's size comes from an aggregation that is combined before the shuffle, and the documents meet
their group's row in a sorted join whose hot keys Spark splits, so one text may make up any share of
the table. The rows of groups are never broadcast: they hold digits, and grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.runtime import materialize, new_run_dir

FIRST_DIGIT = 64
DIGIT_GROWTH = 32
VERDICT = ["keep_id", "group_size", "kept"]


def mark_exact_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", columns: list[str] | None = None
) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Rows with the same text form a group. Its row with the largest ``doc_id`` is kept (a missing id
    ranks lowest; of repeated ids one row is kept) and ``keep_id`` names it. A missing text counts as
    empty. ``columns`` limits the input columns returned. An empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "exact-copies")
    wanted = docs.select(*[f"`{name}`" for name in columns or docs.columns])
    rows = docs.select(
        F.struct(*[docs[f"`{name}`"] for name in wanted.columns if name not in VERDICT]).alias("row"),
        docs[doc_id].alias("id"),
        tables.utf8(docs[text]).alias("bytes"),
    )

    first = [F.length("bytes").alias("length"), F.substring("bytes", 1, FIRST_DIGIT).alias("digit")]
    shared = rows.select(*first).groupBy("length", "digit").count().where("count > 1")
    shared = shared.select("length", "digit", F.monotonically_increasing_id().alias("group"))
    shared = materialize(shared, f"{folder}/digits-0")
    # Nobody ends at the first digit: rows in shared groups get a number of their own when written.
    level = tables.pinned(
        rows.select("row", "id", *first, F.expr(f"substring(bytes, {FIRST_DIGIT + 1})").alias("rest"))
        .join(shared.hint("merge"), ["length", "digit"], "left")
        .select(
            "row",
            "id",
            "group",
            F.when(F.col("group").isNotNull(), F.col("rest")).alias("rest"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    alone = [F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")]
    settled = [level.where("group is null").select("row", *alone)]
    active = level.where("group is not null")

    width, step = FIRST_DIGIT * DIGIT_GROWTH, 1
    while not active.isEmpty():
        # A byte travels once: in the digit, or in the rest behind it.
        digit, rest = F.expr(f"substring(rest, 1, {width})"), F.expr(f"substring(rest, {width + 1})")
        split = active.select("row", "id", "number", "group", digit.alias("digit"), rest.alias("rest"))
        groups = (
            split.groupBy("group", "digit")
            .agg(F.count("*").alias("size"), F.max(F.struct("id", "number")).alias("top"))
            .where("size > 1")
            .select("*", F.monotonically_increasing_id().alias("next"))
        )
        groups = materialize(groups, f"{folder}/digits-{step}")
        ended = F.length("digit") < width
        level = tables.pinned(
            split.join(groups.hint("merge"), ["group", "digit"], "left").select(
                "row",
                "id",
                "number",
                "size",
                "top",
                F.when(~ended, F.col("next")).alias("group"),
                F.when(~ended & F.col("next").isNotNull(), F.col("rest")).alias("rest"),
            )
        )
        settled.append(level.where("size is null").select("row", *alone))
        settled.append(
            level.where("size is not null and group is null").select(
                "row",
                F.col("top.id").alias("keep_id"),
                F.col("size").alias("group_size"),
                (F.col("number") == F.col("top.number")).alias("kept"),
            )
        )
        active = level.where("group is not null").select("row", "id", "number", "group", "rest")
        width, step = width * DIGIT_GROWTH, step + 1

    marked = settled[0]
    for part in settled[1:]:
        marked = marked.unionByName(part)
    return marked.select("row.*", *VERDICT)


def drop_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without further copies of a text: one row stays for each distinct text.

    Rows, missing values and an empty table are treated as by ``mark_exact_copies``. The comparison sees
    numbered texts only, and the numbers of the rows that go are then taken out of the table.
    """
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")
    folder = new_run_dir(docs.sparkSession, "without-exact-copies")
    whole = materialize(docs.select(row, F.monotonically_increasing_id().alias("number")), f"{folder}/documents")
    texts = whole.select("number", F.col("row").getField(text).alias("text"), F.col("row").getField(doc_id).alias("id"))
    copies = mark_exact_copies(texts, "text", "id", columns=["number"]).where("not kept").select("number")
    return whole.join(copies, "number", "left_anti").select("row.*")


def documents_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text of ``documents``, with a SHA-256 of the text for later lookups."""
    docs = tables.documents(spark, tables_dir)
    hashed = docs.withColumn("text_sha256", F.sha2(tables.utf8(F.col("text")), 256))
    marked = mark_exact_copies(hashed, columns=["doc_id", "text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
