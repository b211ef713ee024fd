SELECT passport AS passport_num, entry_dt
FROM blacklist_sheets s
WHERE NOT EXISTS (
    SELECT 1 FROM blacklist_sheets e WHERE e.passport = s.passport AND e.update_dt < s.update_dt
)
