-- Client snapshots in the warehouse's terms.
SELECT * FROM client_extracts
