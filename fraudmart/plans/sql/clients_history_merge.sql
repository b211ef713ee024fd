SELECT *
FROM {{merged clients client_history client_id
       last_name,first_name,patronymic,passport_num,passport_valid_to,phone}}
