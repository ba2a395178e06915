"""Entry points: each job reads the tables of a folder and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` is a folder holding
``<table>.parquet`` files (box_lines, box_games, roster_players,
league_teams, api_pages).
"""
