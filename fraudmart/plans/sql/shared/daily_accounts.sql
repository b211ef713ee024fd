-- The account history after each pending day.
SELECT * FROM {{daily_history accounts account_history account_num valid_to,client}}
