-- The stored transactions, enriched from the stored histories.
SELECT *
FROM {{enriched stored_transactions client_history account_history card_history terminal_history}}
