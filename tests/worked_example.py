"""A small league built by the tests: three teams, six games, five players.

A player's team is the first digit of the id. Players 11, 21 and 31 are
guards (G); 12 and 22 are centres (C). Cells are (minutes text, points).
"""

import datetime as dt

from pyspark.sql import functions as F

from courtline.schema import BOX_GAMES, BOX_LINES, COUNTS, ROSTER_PLAYERS

GAMES = [
    (1, "2022-01-01", 1, 2, {11: ("30", 20), 12: ("24", 10), 21: ("36", 18), 22: ("18", 8)}),
    (2, "2022-01-03", 1, 3, {11: ("36", 30), 12: ("0", 0), 31: ("30", 12)}),
    (3, "2022-01-04", 2, 3, {21: ("30", 24), 22: ("20", 6), 31: ("36", 16)}),
    (4, "2022-01-07", 1, 2, {11: ("24", 10), 12: ("12:34", 5), 21: ("36", 12), 22: ("24", 14)}),
    (5, "2022-01-08", 1, 3, {11: ("30", 25), 12: ("20", 4), 31: ("24", 20)}),
    (6, "2022-01-10", 1, 2, {11: ("36", 27), 12: ("30", 16), 21: ("30", 18), 22: ("12", 2)}),
]
POSITIONS = {11: "G", 21: "G", 31: "G", 12: "C", 22: "C"}


def tables(spark):
    games, lines = [], []
    rid = 0
    for gid, day, home, visitor, cells in GAMES:
        d = dt.date.fromisoformat(day)
        games.append((gid, d, 2021, 4, home, visitor, False))
        for pid, (minutes, pts) in cells.items():
            rid += 1
            counts = {c: 0.0 for c in COUNTS}
            counts["pts"] = float(pts)
            ts = dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=1)
            lines.append((rid, gid, pid, pid // 10, minutes, *[counts[c] for c in COUNTS], ts))
    players = [(pid, f"P{pid}", f"L{pid}", pos, None, pid // 10) for pid, pos in POSITIONS.items()]
    return (spark.createDataFrame(lines, BOX_LINES), spark.createDataFrame(games, BOX_GAMES),
            spark.createDataFrame(players, ROSTER_PLAYERS))


# Expected lagged features with N = 2 for stat pts, rounded to four places;
# None is NULL. Columns: player_pts_mean, player_pts_per36, player_avg_min,
# pts_mean_mean, pts_mean_std, team_pts_pg, team_pos_pts_pg,
# opponent_team_opp_pos_pts_pg, league_opp_pts_pg_mean, league_opp_pts_pg_std.
EXPECTED = {
    ("01-01", 11): [None] * 10,
    ("01-01", 12): [None] * 10,
    ("01-01", 21): [None] * 10,
    ("01-01", 22): [None] * 10,
    ("01-03", 11): [20, 24, 30, 20, None, 30, 20, None, 19, 1.4142],
    ("01-03", 31): [None, None, None, 20, None, None, None, 18, 19, 1.4142],
    ("01-04", 21): [18, 18, 36, 16.6667, 4.1633, 26, 18, 30, 21.6667, 7.6376],
    ("01-04", 22): [8, 16, 18, 8, None, 26, 8, None, 9, 1.4142],
    ("01-04", 31): [12, 14.4, 30, 16.6667, 4.1633, 12, 12, 20, 21.6667, 7.6376],
    ("01-07", 11): [25, 27.2727, 33, 19.3333, 6.6583, 30, 25, 18, 20, 6.245],
    ("01-07", 21): [21, 22.9091, 33, 19.3333, 6.6583, 28, 21, 15, 20, 6.245],
    ("01-07", 22): [7, 13.2632, 19, 7, None, 28, 7, 8, 8, 2],
    ("01-08", 11): [20, 24, 30, 18.3333, 3.7859, 20, 20, 27, 17.3333, 8.3865],
    ("01-08", 12): [10, 15, 24, 8.5, 2.1213, 20, None, 6, 9, 2.6458],
    ("01-08", 31): [14, 15.2727, 33, 18.3333, 3.7859, 14, 14, 12, 17.3333, 8.3865],
    ("01-10", 11): [17.5, 23.3333, 27, 17.75, 0.3536, 19.5, 17.5, 13, 17.8333, 5.9652],
    ("01-10", 12): [7, 11.4545, 22, 8.5, 2.1213, 19.5, 7, None, 9.6667, 4.5092],
    ("01-10", 21): [18, 19.6364, 33, 17.75, 0.3536, 28, 18, 16, 17.8333, 5.9652],
    ("01-10", 22): [10, 16.3636, 22, 8.5, 2.1213, 28, 10, None, 9.6667, 4.5092],
}
COLUMNS = ["player_pts_mean", "player_pts_per36", "player_avg_min", "pts_mean_mean", "pts_mean_std",
           "team_pts_pg", "team_pos_pts_pg", "opponent_team_opp_pos_pts_pg",
           "league_opp_pts_pg_mean", "league_opp_pts_pg_std"]


def rounded(df, cols):
    rows = df.select(F.date_format("game_date", "MM-dd").alias("d"), "player_id",
                     *[F.round(c, 4).alias(c) for c in cols]).collect()
    return {(r["d"], r["player_id"]): [r[c] for c in cols] for r in rows}
