-- The stored transactions, labelled in the light of everything known.
WITH everything AS (SELECT *, DATE 'infinity' AS seen_through FROM {{enriched_fact}})
SELECT * FROM {{labelled everything seen_through}}
