SELECT first_name, last_name, name FROM prepare_hr
