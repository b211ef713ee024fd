-- For each key and each row of "days", the last version that has started, else the first.
-- Arguments: the entity, its history, its key.
SELECT day, h.*
FROM {{numbered_$1 $2}} h, days
QUALIFY version_no = coalesce(
    max(version_no) FILTER (start_dt <= day) OVER (PARTITION BY $3, day), 1
)
