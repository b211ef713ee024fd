-- Each listed passport with its earliest entry date.
SELECT passport AS passport_num, min(entry_dt) AS entry_dt FROM blacklist_sheets GROUP BY passport
