-- The stored transactions as the run of their own day labelled them.
WITH visible AS (
    SELECT *
    FROM {{enriched_fact}}
    JOIN (SELECT DISTINCT update_dt AS seen_through FROM stored_transactions)
      ON update_dt <= seen_through
)
SELECT * FROM {{labelled visible seen_through}} WHERE trans_day = seen_through
