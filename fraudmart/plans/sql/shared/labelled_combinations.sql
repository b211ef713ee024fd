-- Every combination of versions, labelled as a transaction of its own.
WITH everything AS (SELECT *, DATE 'infinity' AS seen_through FROM {{combinations}})
SELECT * FROM {{labelled everything seen_through}}
