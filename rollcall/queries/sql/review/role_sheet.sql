SELECT h.name, m.login, h.last_name, h.first_name, h.title AS hr_title, m.title AS account_title,
       h.email AS hr_email, m.email AS account_email,
       h.supervisor, h.department, h.functional_area, h.office
FROM prepare_hr h JOIN upsert_master m ON h.name = m.name
