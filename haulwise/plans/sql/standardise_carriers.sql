-- Names trimmed of spaces; emails trimmed and lower-cased.
SELECT carrier_id, trim(carrier_name, ' ') AS carrier_name, country_code, carrier_type,
       lower(trim(contact_email, ' ')) AS contact_email, is_active, created_at
FROM carriers
