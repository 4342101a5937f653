SELECT title AS "TITLE", full_name AS "NAME", email AS "EMAIL" FROM contractor_list
