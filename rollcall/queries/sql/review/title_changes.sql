SELECT p.name, p.login, p.email,
       lower(trim(b.title, $space)) AS former_title, lower(trim(p.title, $space)) AS new_title
FROM review_population p
JOIN prepare_baseline b ON p.name = b.name
ANTI JOIN prepare_baseline anyone
  ON lower(trim(anyone.title, $space)) = lower(trim(p.title, $space))
