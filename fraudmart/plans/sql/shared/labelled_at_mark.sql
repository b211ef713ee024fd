-- The stored transactions, labelled with the blacklist sheets up to the mark.
WITH everything AS (SELECT *, DATE '2024-02-28' AS seen_through FROM {{enriched_fact}})
SELECT * FROM {{labelled everything seen_through}}
