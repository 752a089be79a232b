SELECT d.player_key, d.fetched_at, member.key AS attribute, member.type AS json_kind,
       member.value ->> '$' AS text
FROM (SELECT player_key, fetched_at, TRY_CAST(doc AS JSON) AS doc FROM player_docs) d,
     json_each(d.doc) member
WHERE json_type(d.doc) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY d.player_key, d.fetched_at, member.key
                           ORDER BY member.id DESC) = 1
