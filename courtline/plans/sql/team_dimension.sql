WITH {common},
t AS (SELECT r.team.id AS team_id, fetched_at, page_id, page_pos, r.team.abbreviation AS abbreviation,
             r.team.name AS name, r.team.city AS city, r.team.conference AS conference, r.team.division AS division
      FROM feed WHERE r.team IS NOT NULL)
SELECT team_id,
       arg_min(abbreviation, (fetched_at, page_id, page_pos)) FILTER (WHERE abbreviation IS NOT NULL) AS abbreviation,
       arg_min(name, (fetched_at, page_id, page_pos)) FILTER (WHERE name IS NOT NULL) AS name,
       arg_min(city, (fetched_at, page_id, page_pos)) FILTER (WHERE city IS NOT NULL) AS city,
       arg_min(conference, (fetched_at, page_id, page_pos)) FILTER (WHERE conference IS NOT NULL) AS conference,
       arg_min(division, (fetched_at, page_id, page_pos)) FILTER (WHERE division IS NOT NULL) AS division,
       count(*) AS records
FROM t GROUP BY team_id
