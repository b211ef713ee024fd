WITH RECURSIVE links AS {{client_links}}, reach AS (
    SELECT client_id AS origin, client_id FROM client_history WHERE client_id IS NOT NULL
    UNION
    SELECT origin, linked_id FROM reach JOIN links USING (client_id)
)
SELECT client_id, min(origin) AS group_id, count(*) AS group_size FROM reach GROUP BY client_id
