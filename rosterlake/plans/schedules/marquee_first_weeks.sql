-- uses: draft_meetings, labelled_rules
SELECT league_id, candidate, mu, min(m.week) AS first_week, count(m.week) AS meetings,
       coalesce(min(m.week) IN (1, 14), false) AS forbidden
FROM (SELECT DISTINCT league_id, candidate FROM schedule_candidates)
JOIN (SELECT league_id, mu FROM labelled_rules WHERE kind = 'marquee') USING (league_id)
LEFT JOIN draft_meetings m USING (league_id, candidate, mu)
GROUP BY league_id, candidate, mu
