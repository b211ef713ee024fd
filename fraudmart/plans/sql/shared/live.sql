-- The open rows of a history that do not mark a deletion.
SELECT * FROM $1 WHERE end_dt = DATE '2999-12-31' AND deleted_flg = '0'
