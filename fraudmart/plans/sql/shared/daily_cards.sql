-- The card history after each pending day.
SELECT * FROM {{daily_history cards card_history card_num account_num}}
