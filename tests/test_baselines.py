"""League baselines and approximate quantiles against brute-force versions.

The brute force applies the carry-forward rule literally: on every active
date of a position (a date where some player of the position has a value)
between a player's first and last game, the player contributes the latest
value known on that date; the baseline is the mean and sample deviation of
those contributions.
"""

import math

import pandas as pd
from pyspark.sql import functions as F

from courtline.jobs import analysis
from courtline.jobs.core import clean_fact
from courtline.plans.league import league_player_baseline
from courtline.plans.players import player_rolling


def brute_baseline(rows: pd.DataFrame, entity: str, cohort: str, col: str) -> dict:
    out = {}
    for pos, grp in rows.groupby(cohort):
        active = sorted(grp.loc[grp[col].notna(), "game_date"].unique())
        series = {e: g.sort_values("game_date") for e, g in grp.groupby(entity)}
        for d in active:
            vals = []
            for g in series.values():
                if g["game_date"].iloc[0] <= d <= g["game_date"].iloc[-1]:
                    known = g.loc[(g["game_date"] <= d) & g[col].notna(), col]
                    if len(known):
                        vals.append(float(known.iloc[-1]))
            if vals:
                mean = sum(vals) / len(vals)
                std = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) if len(vals) > 1 else None
                out[(pos, d)] = (mean, std)
    return out


def test_league_player_baseline_matches_brute_force(spark, data_dir):
    clean = clean_fact(spark, data_dir)
    rows = player_rolling(clean, 15, ["fpts"])
    got = league_player_baseline(rows, ["fpts"]).collect()
    local = rows.select("player_id", "player_position", "game_date", "player_fpts_mean").toPandas()
    want = brute_baseline(local, "player_id", "player_position", "player_fpts_mean")
    have = {(r.player_position, r.game_date): (r.fpts_mean_mean, r.fpts_mean_std) for r in got
            if r.fpts_mean_mean is not None}
    assert set(have) == set(want)
    for key, (m, s) in want.items():
        hm, hs = have[key]
        assert abs(hm - m) < 1e-9
        assert (s is None and hs is None) or abs(hs - s) < 1e-9


def test_approx_quantiles_within_rank_error(spark, data_dir):
    got = analysis.approx_fpts_quantiles(spark, data_dir).collect()
    values = sorted(r.fpts for r in clean_fact(spark, data_dir).select("fpts")
                    .filter(F.col("fpts").isNotNull()).collect())
    n = len(values)
    assert len(got) == 9
    for r in got:
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions, r
        assert min(abs(pos - target) for pos in positions) <= 0.01 * n
