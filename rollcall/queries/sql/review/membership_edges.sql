SELECT name,
       unnest(list_distinct([lower(trim(piece, $space)) FOR piece IN string_split(member_of, ',')
                             IF trim(piece, $space) <> ''])) AS group_name,
       email, login, lower(trim(title, $space)) AS title
FROM review_population
