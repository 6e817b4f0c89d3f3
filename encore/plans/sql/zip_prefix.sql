SELECT account_id, billing_zip_code, split_part(billing_zip_code, '-', 1) AS zip_prefix FROM accounts
