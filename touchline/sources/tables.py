"""The landing zone: raw input tables of one or more football seasons, stored as parquet.

``read_table(spark, tables_dir, name)`` reads ``{tables_dir}/{name}.parquet``. The two staging
tables hold the fields of the staged CSV files as text, so they are read with a declared schema:
the loader decides how each field is typed, never the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw inputs of the warehouse load.
INPUT_TABLES = (
    "fixture_results",
    "home_team_stats",
    "away_team_stats",
    "player_cards",
    "player_values",
    "club_directory",
    "manager_sheet",
    "stadium_sheet",
    "referee_sheet",
    "staged_matches",
    "staged_team_stats",
)

# Field order of a staged matches file, as written by the preparation step.
STAGED_MATCH_FIELDS = (
    "fixture_id",
    "home_team_id",
    "home_team_name",
    "away_team_id",
    "away_team_name",
    "goals_home",
    "goals_away",
    "match_date",
    "match_time",
    "matchday_number",
    "referee_id",
)

# Field order of a staged team-stats file.
STAGED_TEAM_STAT_FIELDS = (
    "fixture_id",
    "team_id",
    "team_name",
    "shots_on_goal",
    "total_shots",
    "fouls",
    "corner_kicks",
    "offsides",
    "ball_possession",
    "yellow_cards",
    "red_cards",
    "expected_goals",
    "is_home",
    "matchday_number",
)


def _staged_schema(fields: tuple[str, ...]) -> T.StructType:
    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + [T.StructField(f, T.StringType()) for f in fields]
    )


STAGED_MATCH_SCHEMA = _staged_schema(STAGED_MATCH_FIELDS)
STAGED_TEAM_STAT_SCHEMA = _staged_schema(STAGED_TEAM_STAT_FIELDS)

_DECLARED = {
    "staged_matches": STAGED_MATCH_SCHEMA,
    "staged_team_stats": STAGED_TEAM_STAT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def arriving_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder and the name pattern of a landing table's files: a table is one file or a folder of files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (table_path(tables_dir, name), "*") if files.getFileStatus(path).isDirectory() else (tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table; the staged text tables use their declared all-text schema."""
    reader = spark.read
    schema = _DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def staged_folder(source_file_col):
    """`main` or `additional`: the staging folder a staged row came from."""
    return F.substring_index(source_file_col, "/", 1)
