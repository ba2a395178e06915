"""Players registered under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.scalar import full_name
from courtline.plans.cleaning import distinct_games, latest_records


def records_per_day(lines: DataFrame, games: DataFrame) -> DataFrame:
    """How many records each player id has on each date; those of unknown games have no date."""
    dates = distinct_games(games).select("game_id", "game_date")
    return latest_records(lines).join(dates, "game_id", "left") \
        .groupBy("player_id", "game_date").agg(F.count(F.lit(1)).alias("records"))


def main_ids(players: DataFrame, days: DataFrame) -> DataFrame:
    """Each player id with the smallest id of the same person.

    Ids with the same full name are one person. Nobody plays twice on a date, so
    where two ids of a name both have records on one, they belong to namesakes, and
    all ids of that name stay apart.
    """
    ids = players.groupBy("player_id").agg(F.min(full_name()).alias("full_name"))
    shared = ids.filter(F.col("full_name").isNotNull()).groupBy("full_name") \
        .agg(F.min("player_id").alias("_main"), F.max("player_id").alias("_last")).filter("_main < _last")
    dated = days.filter(F.col("game_date").isNotNull()).join(ids.join(shared, "full_name", "left_semi"), "player_id")
    namesakes = dated.groupBy("full_name", "game_date").agg(F.min("player_id").alias("_a"), F.max("player_id").alias("_b")) \
        .filter("_a < _b").select("full_name").distinct()
    people = shared.join(namesakes, "full_name", "left_anti")
    counts = days.groupBy("player_id").agg(F.sum("records").alias("records"))
    return ids.join(people, "full_name", "left").join(counts, "player_id", "left").select(
        "player_id", "full_name", F.coalesce("_main", "player_id").alias("main_id"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def under_main_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The latest version of each record, under its player's main id; ids that aren't known stay."""
    moved = ids.filter("main_id <> player_id").select("player_id", "main_id")
    return latest_records(lines).join(moved, "player_id", "left") \
        .withColumn("player_id", F.coalesce("main_id", "player_id")).select(*lines.columns)
