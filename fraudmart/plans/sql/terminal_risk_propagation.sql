WITH RECURSIVE used AS (
    SELECT * FROM stored_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), links AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS degree
    FROM (
        SELECT ['card', card_num] AS node, ['terminal', terminal] AS neighbour FROM used
        UNION SELECT ['terminal', terminal], ['card', card_num] FROM used
    )
), seeds AS (
    SELECT DISTINCT ['card', card_num] AS node FROM used WHERE fraud_verdict
), bases AS (
    SELECT DISTINCT node,
           CASE WHEN node IN (FROM seeds) THEN 1 / (SELECT count(*) FROM seeds) ELSE 0 END AS base
    FROM links
), steps AS (
    SELECT 0 AS step, node, base AS risk FROM bases
    UNION ALL
    SELECT step + 1, neighbour, 0.15 * base + 0.85 * sum(risk / degree)
    FROM steps
    JOIN links USING (node)
    JOIN bases ON bases.node = neighbour
    WHERE step < 10
    GROUP BY step, neighbour, base
)
SELECT node[1] AS node_kind, node[2] AS node_key, risk FROM steps WHERE step = 10
