SELECT full_name AS name, login FROM reviewed_values
