"""Streaming jobs over the results feed, the player cards and the per-side statistics.

Each job reads its landing table as a file stream and maintains a table through change logs
(:mod:`touchline.streaming.tables`). For the live standings, each micro-batch logs how it changes the totals of
the clubs it concerns, so a late correction revises the points already counted instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.dedup import keep_latest
from touchline.plans import players as pl
from touchline.plans import reports as rp
from touchline.runtime import finished_folders, new_run_dir
from touchline.sources.parts import parts_that_may_hold, read_parts, write_part
from touchline.sources.tables import arriving_files
from touchline.streaming import tables as stt

RESULT_KEY, RESULT_ORDER = ("fixture_id",), "ingested_at"
# Long-running streams fold their change log into a snapshot every this many micro-batches.
COMPACT_EVERY = 100
# A landing table may lie in many small files, so they are taken by size: a micro-batch has a fixed cost.
BATCH_BYTES = 64 * 1024 * 1024


def maintain_latest_results(
    spark: SparkSession, source_dir: str, glob: str, root: str, batch_bytes: int | None = None
) -> DataFrame:
    """Fold result files arriving in ``source_dir`` into the latest-delivery table under ``root``."""
    schema = _first_schema(spark, source_dir, glob)
    stream = stt.file_stream(spark, source_dir, schema, glob=glob, batch_bytes=batch_bytes)
    stt.maintain_latest(
        stream, RESULT_KEY, RESULT_ORDER, f"{root}/results_log", f"{root}/_checkpoints/results", compact_every=COMPACT_EVERY
    )
    return stt.current_latest(spark, f"{root}/results_log", schema, RESULT_KEY, RESULT_ORDER)


def _first_schema(spark: SparkSession, folder: str, glob: str):
    return spark.read.option("pathGlobFilter", glob).parquet(folder).schema


def latest_results_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current results table, one row per fixture, maintained from the feed read as a stream."""
    root = new_run_dir(spark, "latest_results_stream")
    return maintain_latest_results(spark, *arriving_files(spark, tables_dir, "fixture_results"), root, BATCH_BYTES)


TOTALS = ("played", "won", "drawn", "lost", "goals_for", "goals_against")
CLUB = ("league_id", "season", "club_id")
_CHANGES = T.StructType(
    [T.StructField(name, T.IntegerType() if name == "season" else T.LongType()) for name in (*CLUB, *TOTALS)]
)


def _added_up(changes: DataFrame) -> DataFrame:
    sums = changes.groupBy(*CLUB).agg(*[F.sum(name).cast("bigint").alias(name) for name in TOTALS])
    return sums.where(" or ".join(f"{name} <> 0" for name in TOTALS))


def _played(deliveries: DataFrame) -> DataFrame:
    return deliveries.dropna(subset=["goals_home", "goals_away"])


def maintain_live_standings(
    spark: SparkSession, source_dir: str, glob: str, root: str, batch_bytes: int | None = None
) -> DataFrame:
    """Standings kept current per micro-batch from result files arriving in ``source_dir``.

    A batch writes only what it changes: it takes back what its fixtures counted for before, and adds what they
    count for now. So a correction, a fixture moved to another season and a withdrawn result leave nothing behind.
    The league tables are the sums of all changes. To know the earlier deliveries of its own fixtures, a batch opens
    only the parts of the log that may hold them.
    """
    schema = _first_schema(spark, source_dir, glob)
    log, changes = f"{root}/results_log", f"{root}/standings_changes"
    prefix = f"{stt.BATCH_COL}="

    def refresh(batch: DataFrame, batch_id: int) -> None:
        own = f"{prefix}{batch_id}"
        write_part(keep_latest(batch, list(RESULT_KEY), RESULT_ORDER), log, own, RESULT_KEY)
        new = read_parts(spark, log, [own], schema)
        earlier = [part for part in finished_folders(spark, log) if int(part.removeprefix(prefix)) < batch_id]
        logged = read_parts(spark, log, parts_that_may_hold(new.select(*RESULT_KEY), log, earlier, RESULT_KEY), schema)
        old = keep_latest(logged.join(new.select(*RESULT_KEY), list(RESULT_KEY), "left_semi"), list(RESULT_KEY), RESULT_ORDER)
        now = keep_latest(old.unionByName(new), list(RESULT_KEY), RESULT_ORDER)
        before = rp.club_totals(_played(old)).select(*CLUB, *[(-F.col(name)).alias(name) for name in TOTALS])
        stt.write_log(_added_up(before.unionByName(rp.club_totals(_played(now)))), changes, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            stt.compact_log(spark, changes, _CHANGES, _added_up)

    stream = stt.file_stream(spark, source_dir, schema, glob=glob, batch_bytes=batch_bytes)
    stt.run_available(stream, refresh, f"{root}/_checkpoints/standings")
    return rp.ranked(_added_up(stt.read_log(spark, changes, _CHANGES)))


def live_standings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League standings maintained from the results stream; corrections replace earlier results."""
    root = new_run_dir(spark, "live_standings_stream")
    return maintain_live_standings(spark, *arriving_files(spark, tables_dir, "fixture_results"), root, BATCH_BYTES)


def maintain_latest_cards(
    spark: SparkSession, source_dir: str, glob: str, root: str, batch_bytes: int | None = None
) -> DataFrame:
    """The latest card per identity, from card files arriving in ``source_dir``."""
    schema = _first_schema(spark, source_dir, glob)
    stream = stt.file_stream(spark, source_dir, schema, glob=glob, batch_bytes=batch_bytes).select(*pl.CARD_COLUMNS)
    card_schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).select(*pl.CARD_COLUMNS).schema
    stt.maintain_latest(
        stream, pl.IDENTITY, "row_seq", f"{root}/cards_log", f"{root}/_checkpoints/cards", compact_every=COMPACT_EVERY
    )
    return stt.current_latest(spark, f"{root}/cards_log", card_schema, pl.IDENTITY, "row_seq")


def latest_cards_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest card per (name, club, nation), maintained from the cards read as a stream."""
    root = new_run_dir(spark, "latest_cards_stream")
    return maintain_latest_cards(spark, *arriving_files(spark, tables_dir, "player_cards"), root, BATCH_BYTES)


SIDE_STAT_COLUMNS = (
    "fixture_id",
    "team_id",
    "team_name",
    "shots_on_goal",
    "shots_off_goal",
    "total_shots",
    "blocked_shots",
    "shots_insidebox",
    "shots_outsidebox",
    "fouls",
    "corner_kicks",
    "offsides",
    "ball_possession",
    "yellow_cards",
    "red_cards",
    "goalkeeper_saves",
    "total_passes",
    "passes_accurate",
    "passes_pct",
    "expected_goals",
)


def maintain_side_stats(spark: SparkSession, source_dir: str, root: str, globs: dict[str, str]) -> DataFrame:
    """Each distinct side-statistics row once, with its delivery count, from two side streams."""
    return _maintain_sides(spark, root, {side: (source_dir, glob) for side, glob in globs.items()})


def _maintain_sides(
    spark: SparkSession, root: str, sources: dict[str, tuple[str, str]], batch_bytes: int | None = None
) -> DataFrame:
    parts = []
    for side, (source_dir, glob) in sources.items():
        schema = _first_schema(spark, source_dir, glob)
        stream = stt.file_stream(spark, source_dir, schema, glob=glob, batch_bytes=batch_bytes).withColumnsRenamed(
            {f"{side}_team_id": "team_id", f"{side}_team_name": "team_name"}
        ).select(*SIDE_STAT_COLUMNS)
        log = f"{root}/{side}_log"
        stt.maintain_distinct_counts(stream, log, f"{root}/_checkpoints/{side}", compact_every=COMPACT_EVERY)
        logged_schema = T.StructType(stream.schema.fields + [T.StructField("copies", T.LongType())])
        parts.append(
            stt.current_distinct_counts(spark, log, logged_schema).select(F.lit(side).alias("side"), "*")
        )
    return parts[0].unionByName(parts[1])


def side_stats_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away statistics read as streams, each delivered row kept once with its copies."""
    root = new_run_dir(spark, "side_stats_stream_dedup")
    sources = {side: arriving_files(spark, tables_dir, f"{side}_team_stats") for side in ("home", "away")}
    return _maintain_sides(spark, root, sources, BATCH_BYTES)
