-- The client dimension after a full refresh: the extract unchanged.
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to,
       phone, create_dt, update_dt FROM bank_clients
