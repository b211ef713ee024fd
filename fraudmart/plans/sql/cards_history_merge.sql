SELECT * FROM {{merged cards card_history card_num account_num}}
