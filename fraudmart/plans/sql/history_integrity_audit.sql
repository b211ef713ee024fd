WITH versions AS (
    SELECT *, row_number() OVER () AS row_id
    FROM (
        SELECT 'clients' AS entity, client_id AS entity_key, start_dt, end_dt FROM client_history
        UNION ALL SELECT 'accounts', account_num, start_dt, end_dt FROM account_history
        UNION ALL SELECT 'cards', card_num, start_dt, end_dt FROM card_history
        UNION ALL SELECT 'terminals', terminal_id, start_dt, end_dt FROM terminal_history
    )
    WHERE entity_key IS NOT NULL
), compared AS (
    SELECT entity, entity_key,
           bool_or(a.row_id != b.row_id AND b.start_dt BETWEEN a.start_dt AND a.end_dt) AS shared,
           bool_or(b.start_dt > a.end_dt) AS followed,
           bool_or(a.end_dt + 1 BETWEEN b.start_dt AND b.end_dt) AS continued
    FROM versions a
    JOIN versions b USING (entity, entity_key)
    WHERE a.start_dt <= a.end_dt AND b.start_dt <= b.end_dt
    GROUP BY entity, entity_key, a.row_id
), faults AS (
    SELECT entity, entity_key, 'open_count' AS fault
    FROM versions
    GROUP BY ALL
    HAVING count(*) FILTER (end_dt = DATE '2999-12-31') != 1
    UNION SELECT entity, entity_key, 'no_start' FROM versions WHERE start_dt IS NULL
    UNION SELECT entity, entity_key, 'inverted' FROM versions WHERE end_dt < start_dt
    UNION SELECT entity, entity_key, 'overlap' FROM compared WHERE shared
    UNION SELECT entity, entity_key, 'gap' FROM compared WHERE followed AND NOT continued
)
SELECT entity, entity_key, fault, count(*) AS version_count
FROM faults
JOIN versions USING (entity, entity_key)
GROUP BY ALL
