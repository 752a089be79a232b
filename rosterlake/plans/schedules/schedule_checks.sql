-- uses: marquee_first_weeks, rematch_gaps, draft_meetings, labelled_rules
WITH checked AS (
    SELECT league_id, candidate,
           (SELECT count(DISTINCT first_week) = count(*) AND NOT coalesce(bool_or(forbidden), false)
            FROM marquee_first_weeks f
            WHERE f.league_id = d.league_id AND f.candidate = d.candidate) AS marquee_ok,
           NOT EXISTS (
               SELECT mu, week FROM labelled_rules r
               WHERE r.league_id = d.league_id AND r.kind = 'pinned'
               EXCEPT
               SELECT mu, week FROM draft_meetings m
               WHERE m.league_id = d.league_id AND m.candidate = d.candidate) AS pinned_ok,
           (SELECT min(week_diff) FROM rematch_gaps g
            WHERE g.league_id = d.league_id AND g.candidate = d.candidate) AS min_gap
    FROM (SELECT DISTINCT league_id, candidate FROM schedule_candidates) d
)
SELECT *, coalesce(min_gap > 3, true) AS rematch_ok,
       marquee_ok AND pinned_ok AND rematch_ok AS passed
FROM checked
