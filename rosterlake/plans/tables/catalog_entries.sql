-- uses: doc_attributes
SELECT player_key AS player_id, fetched_at,
       max(text) FILTER (attribute = 'full_name') AS full_name,
       max(text) FILTER (attribute = 'position') AS position,
       max(text) FILTER (attribute = 'team') AS team,
       max(text) FILTER (attribute = 'age') AS age,
       max(text) FILTER (attribute = 'injury_status') AS injury_status,
       count(*) FILTER (json_kind <> 'NULL') AS attribute_count
FROM doc_attributes
GROUP BY player_key, fetched_at
HAVING bool_or(attribute = 'player_id' AND text = player_key)
