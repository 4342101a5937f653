SELECT DISTINCT token FROM exclusion_tokens WHERE applies_to = 'service_login' AND token <> ''
