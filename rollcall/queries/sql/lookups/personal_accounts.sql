SELECT login, name, email
FROM prepare_accounts ANTI JOIN service_tokens ON contains(lower(trim(login, $space)), token)
