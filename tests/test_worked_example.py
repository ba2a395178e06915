import datetime as dt
import re

import pytest

from courtline.plans.cleaning import clean_lines
from courtline.plans.features import build_features, line_ups, matchup_features, player_rows
from courtline.plans.players import player_rolling
from courtline.plans.profiles import season_box_totals, season_defense_profile, season_offense_profile
from courtline.plans.teams import allowed_totals, position_grid, scored_totals
from tests.worked_example import COLUMNS, EXPECTED, rounded, tables


def test_matchup_features_match_worked_example(spark):
    lines, games, players = tables(spark)
    clean = clean_lines(lines, games, players)
    assert clean.count() == 19
    got = rounded(matchup_features(clean, 2, ["pts"]), COLUMNS)
    assert set(got) == set(EXPECTED)
    for key, want in EXPECTED.items():
        have = got[key]
        for name, w, h in zip(COLUMNS, want, have):
            if w is None:
                assert h is None, (key, name, h)
            else:
                assert h is not None and abs(h - w) < 1e-4, (key, name, h, w)


def test_standardized_table_has_expected_width(spark):
    lines, games, players = tables(spark)
    clean = clean_lines(lines, games, players)
    feats = matchup_features(clean, 2, ["fpts"])
    assert len(feats.columns) == 22
    assert len(build_features(clean, 2, ["fpts"]).columns) == 29


def test_standardized_values_match_worked_example(spark):
    # Player 11 on 7 January: points and minutes of all games run from 2 to 30 and from 12 to 36. The guards'
    # per-36 rates going in are 27.2727, 22.9091 and 14.4, the teams' guards last scored 25, 21 and 14 a game.
    want = {"pts_normed": 2.1544, "pts_normed_scaled": 0.4842, "team_pts_pg_stand": 1.7961,
            "opponent_team_opp_pos_pts_pg_stand": -0.3203, "player_pts_per36_stand": 0.8776, "pts_mean_stand": 0.8511,
            "min_stand": 0.5}
    table = build_features(clean_lines(*tables(spark)), 2, ["pts"])
    assert rounded(table, list(want))["01-07", 11] == [pytest.approx(x, abs=2e-4) for x in want.values()]


def test_a_players_games_are_moved_once_for_all_their_windows(spark):
    clean = clean_lines(*tables(spark), by_player=True)
    assert sorted(clean.collect()) == sorted(clean_lines(*tables(spark)).collect())
    plan = player_rolling(clean, 2, ["fpts"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(player_id" in plan and not re.search(r"hashpartitioning\(player_id#\d+L?, game_date", plan)


def test_line_ups_add_up_to_team_and_position_totals(spark):
    players = player_rows(clean_lines(*tables(spark)), 2, ["pts"])
    sums = line_ups(players, ["pts"])
    for totals in (scored_totals, allowed_totals):
        for by_position in (False, True):
            assert sorted(totals(sums, ["pts"], by_position).collect()) == sorted(totals(players, ["pts"], by_position).collect())


def test_player_games_are_moved_once_to_the_figures_of_both_teams(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = build_features(clean_lines(*tables(spark)), 2, ["pts"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(player_position" in plan
    assert not re.search(r"hashpartitioning\((opponent_)?team_id", plan)


def test_position_grid_keeps_sides_that_fielded_nobody_apart_from_sums_of_nothing(spark):
    day = dt.date(2022, 1, 1)
    rows = spark.createDataFrame([(1, 2, "G", day, None), (2, 1, "C", day, 4.0)],
                                 "team_id long, opponent_team_id long, player_position string, game_date date, pts double")
    got = {(r["team_id"], r["player_position"]): (r["pos_pts"], r["opp_pos_pts"]) for r in position_grid(rows, ["pts"]).collect()}
    assert got == {(1, "G"): (0.0, None), (2, "G"): (None, 0.0), (2, "C"): (4.0, None), (1, "C"): (None, 4.0)}


def test_season_totals_move_player_games_once_for_both_sides(spark):
    clean = clean_lines(*tables(spark))
    totals = season_box_totals(clean)
    got = {(r["side"], r["team_id"], r["player_position"]): r["pts"] for r in totals.where("game_id = 1").collect()}
    assert got == {("own", 1, "G"): 20, ("own", 1, "C"): 10, ("own", 2, "G"): 18, ("own", 2, "C"): 8,
                   ("opponent", 2, "G"): 20, ("opponent", 2, "C"): 10, ("opponent", 1, "G"): 18, ("opponent", 1, "C"): 8}

    def shuffles(table):
        return table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles(totals) == shuffles(clean) + 1


@pytest.mark.parametrize("profile,pts", [(season_offense_profile, [20, 30, 10, 25, 27]), (season_defense_profile, [18, 12, 12, 20, 18])])
def test_season_profiles_count_a_teams_games_without_keeping_each(spark, profile, pts):
    table = profile(clean_lines(*tables(spark)))
    row = table.where("team_id = 1 and player_position = 'G'").first()
    assert row["games"] == len(pts) and row["pts_mean"] == pytest.approx(sum(pts) / len(pts))
    assert "distinct" not in table._jdf.queryExecution().executedPlan().toString()
