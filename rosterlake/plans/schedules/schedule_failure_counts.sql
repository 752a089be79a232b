-- uses: schedule_checks
SELECT league_id, count(*) AS candidates,
       count(*) FILTER (NOT marquee_ok) AS marquee_fails,
       count(*) FILTER (marquee_ok AND NOT pinned_ok) AS pinned_fails,
       count(*) FILTER (marquee_ok AND pinned_ok AND NOT rematch_ok) AS rematch_fails,
       count(*) FILTER (passed) AS passes
FROM schedule_checks
GROUP BY league_id
