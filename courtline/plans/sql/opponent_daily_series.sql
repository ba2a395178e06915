WITH {common}
SELECT opponent_team_id, game_date, avg(fpts) AS mean_fpts, count(*) AS players FROM clean GROUP BY 1, 2
