-- uses: select_schedule
SELECT league_id, week, line, games[0] AS game_1, games[1] AS game_2, games[2] AS game_3,
       games[3] AS game_4, games[4] AS game_5, games[5] AS game_6, games[6] AS game_7,
       games[7] AS game_8
FROM (SELECT league_id, week, CAST(slot // 8 + 1 AS BIGINT) AS line,
             map_from_entries(list((slot % 8, team_a || coalesce(' vs ' || team_b, ' (bye)'))))
                 AS games
      FROM select_schedule WHERE week IS NOT NULL GROUP BY ALL)
