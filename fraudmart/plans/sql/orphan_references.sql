{{unknown_keys transaction_card stored_transactions card_num card_history card_num}}
UNION ALL
{{unknown_keys transaction_terminal stored_transactions terminal terminal_history terminal_id}}
UNION ALL
{{unknown_keys card_account card_history account_num account_history account_num}}
UNION ALL
{{unknown_keys account_client account_history client client_history client_id}}
