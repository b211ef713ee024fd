SELECT *
FROM (
    {{first_changes clients client_history client_id
      last_name,first_name,patronymic,passport_num,passport_valid_to,phone}}
    UNION ALL {{first_changes accounts account_history account_num valid_to,client}}
    UNION ALL {{first_changes cards card_history card_num account_num}}
    UNION ALL {{first_changes terminals terminal_history terminal_id
                terminal_type,terminal_city,terminal_address}}
)
WHERE change_kind IS NOT NULL
