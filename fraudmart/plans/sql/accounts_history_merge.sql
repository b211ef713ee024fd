SELECT * FROM {{merged accounts account_history account_num valid_to,client}}
