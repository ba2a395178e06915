"""courtline: rolling matchup analytics for box-score data on Apache Spark.

The package turns raw box scores (a fact of player-game stat lines plus game,
player and team dimensions, or a raw paged feed of nested records) into
cleaned facts, lagged rolling features for players, teams, opponents and the
league, standardized model inputs, profiles and reports, and trained models.

Layout:
    sources    reading and writing tables and the nested feed
    functions  column expressions (fantasy points, minutes parsing, scaling)
    operators  reusable DataFrame operators (rolling frames, carry-forward,
               exact quantiles, moments, classification metrics)
    plans      the box-score computations built from the operators
    ml         forests, tuning and data-parallel neural networks
    streaming  Structured Streaming ingest and backfill
    jobs       entry points that read a folder of tables and run one job
"""

__version__ = "0.1.0"
