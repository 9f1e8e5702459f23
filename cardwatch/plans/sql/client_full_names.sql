-- Display name of each client: three parts joined by spaces, NULL if any part is NULL.
SELECT client_id, last_name || ' ' || first_name || ' ' || patronymic AS fio FROM bank_clients
