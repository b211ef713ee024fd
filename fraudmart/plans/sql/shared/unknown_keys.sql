-- Values of one column that another table lacks.
-- Arguments: the link's name, the pointing table and column, the target table and key.
SELECT '$1' AS link_name, r.$3 AS missing_key, count(*) AS row_count
FROM $2 r
WHERE NOT EXISTS (SELECT 1 FROM $4 t WHERE t.$5 = r.$3)
GROUP BY r.$3
