WITH RECURSIVE links AS {{client_links}}, walks AS (
    SELECT client_id, 0 AS hops, client_id AS nearest_listed, group_size
    FROM client_history
    JOIN {{linked_client_groups}} USING (client_id)
    WHERE passport_num IN (SELECT passport FROM blacklist_sheets)
    UNION
    SELECT linked_id, hops + 1, nearest_listed, group_size
    FROM walks
    JOIN links USING (client_id)
    WHERE hops < group_size
)
SELECT client_id, hops, nearest_listed
FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, nearest_listed) = 1
