"""Players with several ids, faulty stat lines, and a form table that the feed keeps up to date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.jobs import analysis, core
from courtline.plans import cleaning
from courtline.sources.tables import read_table
from tests.worked_example import tables


@pytest.fixture()
def league(spark, tmp_path):
    """A folder with the small league; a function adds or replaces tables."""
    def write(**more):
        for name, table in more.items():
            table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_ids_of_one_name_are_merged_unless_both_play_on_a_date(spark, league, tmp_path):
    lines, games, roster = tables(spark)
    # 11 and 31 share dates; 22 and the made-up id 5, which has no lines, don't.
    names = roster.withColumns({
        "first_name": F.when(F.col("player_id").isin(11, 31), "Al").when(F.col("player_id") == 22, "Bo").when(F.col("player_id") == 21, "Cy"),
        "last_name": F.when(F.col("player_id") != 12, "Day")})
    extra = names.filter("player_id = 22").withColumn("player_id", F.lit(5).cast("long"))
    folder = league(box_lines=lines.union(lines), box_games=games.union(games), roster_players=names.union(extra).union(extra))
    found = core.merge_player_ids(spark, folder, str(tmp_path / "merged")).collect()
    assert {r.player_id: (r.full_name, r.main_id, r.records) for r in found} == {
        11: ("Al Day", 11, 5), 31: ("Al Day", 31, 3), 22: ("Bo Day", 5, 4), 5: ("Bo Day", 5, 0), 21: ("Cy Day", 21, 4), 12: (None, 12, 5)}
    assert len(found) == 6
    expected = lines.withColumn("player_id", F.when(F.col("player_id") == 22, 5).otherwise(F.col("player_id")))
    assert sorted(spark.read.parquet(str(tmp_path / "merged")).collect()) == sorted(expected.collect())


def test_each_record_is_either_sound_or_in_quarantine(spark, data_dir, tmp_path):
    base = str(tmp_path / "checked")
    broken = {r.id for r in analysis.quarantine_faulty_lines(spark, data_dir, base).collect()}
    latest = cleaning.latest_records(read_table(spark, data_dir, "box_lines"))
    faulty, sound = (spark.read.parquet(f"{base}/faulty={side}") for side in ("true", "false"))
    assert {r.id for r in faulty.select("id").collect()} == broken
    assert faulty.columns == latest.columns
    both = faulty.union(sound)
    assert both.count() == latest.count() and both.exceptAll(latest).isEmpty()


def test_rules_of_a_box_score(spark, league):
    lines, games, roster = tables(spark)
    sound = lines.withColumns({"fgm": F.col("pts") / 2, "fga": F.col("pts")})
    wrong = {1: {"ast": None}, 2: {"pf": -1.0}, 3: {"fgm": 100.0, "pts": 200.0}, 4: {"reb": 3.0}, 5: {"pts": 1.0}, 6: {"game_id": 99},
             7: {"player_id": 99}, 8: {"team_id": 1}, 9: {"reb": None}}
    for key, values in wrong.items():
        sound = sound.withColumns({c: F.when(F.col("id") == key, F.lit(v).cast(sound.schema[c].dataType)).otherwise(F.col(c))
                                   for c, v in values.items()})
    folder = league(box_lines=sound, box_games=games, roster_players=roster)
    assert sorted((r.id, r.rule) for r in analysis.quarantine_faulty_lines(spark, folder).collect()) == [
        (1, "missing_count"), (2, "negative_count"), (3, "made_over_attempted"), (4, "rebounds"), (5, "points"), (6, "unknown_game"),
        (7, "unknown_player"), (8, "foreign_team"), (9, "missing_count")]


def test_no_faulty_lines(spark, league):
    lines, games, roster = tables(spark)
    folder = league(box_lines=lines.limit(0), box_games=games, roster_players=roster)
    assert analysis.quarantine_faulty_lines(spark, folder).collect() == []
