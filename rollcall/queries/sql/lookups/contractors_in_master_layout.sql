SELECT name, email, NULL::VARCHAR AS login, title, NULL::VARCHAR AS member_of
FROM prepare_contractors
