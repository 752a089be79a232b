-- uses: draft_meetings
SELECT league_id, candidate, mu, x.week AS week_x, y.week AS week_y, y.week - x.week AS week_diff
FROM draft_meetings x JOIN draft_meetings y USING (league_id, candidate, mu)
WHERE x.week < y.week
