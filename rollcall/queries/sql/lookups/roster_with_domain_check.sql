SELECT *, coalesce(contains(email, '@example.com'), false) AS has_company_email FROM prepare_hr
