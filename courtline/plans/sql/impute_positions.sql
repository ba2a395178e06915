WITH {common}
SELECT player_id, full_name, position, filled FROM positions
