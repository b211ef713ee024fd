-- What the first snapshot of a dimension changes.
-- Arguments: the entity, its history, its key, the tracked columns.
WITH delivered AS (
    SELECT $3 AS entity_key, count(*) AS variants, any_value(to_json(row($4))) AS tracked
    FROM (SELECT DISTINCT * FROM {{$1_snapshots}} QUALIFY update_dt = min(update_dt) OVER ())
    GROUP BY $3
), current AS (
    SELECT $3 AS entity_key, list(to_json(row($4))) AS versions FROM {{live $2}} GROUP BY $3
)
SELECT '$1' AS entity, entity_key, CASE
    WHEN variants IS NULL THEN 'deleted'
    WHEN variants > 1 THEN NULL
    WHEN NOT EXISTS (SELECT 1 FROM $2 WHERE $3 = entity_key) THEN 'new'
    WHEN versions IS NULL THEN 'returned'
    WHEN NOT list_contains(versions, tracked) THEN 'changed'
END AS change_kind
FROM (SELECT * FROM delivered FULL JOIN current USING (entity_key))
WHERE entity_key != '' AND EXISTS (FROM delivered)
