latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn FROM box_lines) WHERE rn = 1
),
games AS (SELECT DISTINCT * FROM box_games),
roster AS (
  SELECT player_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
         CASE WHEN trim(position) = '' THEN NULL ELSE position END AS pos
  FROM roster_players
),
donors AS (
  SELECT full_name, arg_max(pos, player_id) AS donor FROM roster
  WHERE full_name IS NOT NULL AND pos IS NOT NULL GROUP BY full_name
),
positions AS (
  SELECT r.player_id, r.full_name,
         CASE WHEN coalesce(r.pos, d.donor) = 'F-G' THEN 'G-F'
              WHEN coalesce(r.pos, d.donor) = 'C-F' THEN 'F-C'
              WHEN coalesce(r.pos, d.donor) IS NULL THEN 'UNK'
              ELSE coalesce(r.pos, d.donor) END AS position,
         (r.pos IS NULL AND d.donor IS NOT NULL) AS filled
  FROM roster r LEFT JOIN donors d ON r.full_name = d.full_name
),
parsed AS (
  SELECT *, coalesce(CASE WHEN isnan(try_cast(trim(min) AS DOUBLE)) THEN NULL
                          ELSE try_cast(trim(min) AS DOUBLE) END, 0.0) AS min_num
  FROM latest
),
joined AS (
  SELECT p.id, p.game_id, g.game_date, g.game_season, p.player_id,
         coalesce(pp.position, 'UNK') AS player_position, p.team_id,
         g.game_home_team_id + g.game_visitor_team_id - p.team_id AS opponent_team_id,
         p.min_num AS min, p.fga, p.fgm, p.fta, p.ftm, p.fg3a, p.fg3m, p.dreb, p.oreb, p.reb, p.ast,
         p.stl, p.blk, p.turnover, p.pf, p.pts,
         p.pts + 1.2e0 * p.reb + 1.5e0 * p.ast + 3e0 * p.blk + 3e0 * p.stl - p.turnover AS fpts
  FROM parsed p JOIN games g ON p.game_id = g.game_id
  LEFT JOIN positions pp ON p.player_id = pp.player_id
  WHERE p.min_num <> 0
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_date ORDER BY id DESC) AS rn FROM joined)
  WHERE rn = 1
),
form AS (
  SELECT game_date, player_id, player_position, team_id, opponent_team_id, min, fpts,
         avg(fpts) OVER w AS player_fpts_mean,
         sum(fpts) OVER w * (36e0 / nullif(sum(min) OVER w, 0)) AS player_fpts_per36,
         avg(min) OVER w AS player_avg_min
  FROM clean
  WINDOW w AS (PARTITION BY player_id ORDER BY game_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
),
preds AS (
  SELECT game_date, player_id, opponent_team_id, fpts AS fpts_actual,
         avg(fpts) OVER (w ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS player_fpts_mean_15,
         avg(fpts) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS player_fpts_mean_30,
         avg(fpts) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS player_fpts_mean_50,
         avg(fpts) OVER (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS player_fpts_mean_60
  FROM clean
  WINDOW w AS (PARTITION BY player_id ORDER BY game_date)
),
split_dates AS (
  SELECT game_date, row_number() OVER (ORDER BY game_date) - 1 AS k
  FROM (SELECT DISTINCT game_date FROM clean WHERE game_date >= DATE '2022-01-01')
),
split_cut AS (
  SELECT game_date AS cut FROM split_dates
  WHERE k = (SELECT floor(count(*) * 0.7e0) FROM split_dates)
),
baseline AS (
  SELECT p.*, CASE WHEN round(fpts_actual, 9) >= round(player_fpts_mean_15, 9) THEN 1 ELSE 0 END AS fpts_avg_met
  FROM preds p WHERE p.game_date > (SELECT cut FROM split_cut)
),
classed AS (
  SELECT fpts_avg_met AS y,
         CASE WHEN round(player_fpts_mean_30, 9) >= round(player_fpts_mean_15, 9) THEN 1 ELSE 0 END AS pred
  FROM baseline
),
confusion AS (
  SELECT count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp
  FROM classed
),
feed AS (
  SELECT p.page_id, p.pull_id, p.fetched_at, u.pos AS page_pos, u.r
  FROM api_pages p, LATERAL (SELECT unnest(p.data) AS r, unnest(range(1, len(p.data) + 1)) AS pos) u
),
feed_complete AS (
  SELECT page_id, pull_id, fetched_at, page_pos, r.*,
         CASE WHEN regexp_matches(r.game.date, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$')
              THEN try_cast(substr(r.game.date, 1, 10) AS DATE) END AS feed_date
  FROM feed WHERE r.game IS NOT NULL AND r.player IS NOT NULL AND r.team IS NOT NULL
),
