-- uses: catalog_entries
SELECT player_id, coalesce(nullif(full_name, 'nan'), player_id) AS player_name,
       full_name, position, team,
       CASE WHEN regexp_full_match(age, '[0-9]{1,3}') THEN TRY_CAST(age AS INTEGER) END AS age,
       CAST(attribute_count AS INTEGER) AS attribute_count
FROM catalog_entries
WHERE fetched_at = (SELECT max(fetched_at) FROM player_docs)
