SELECT id FROM submission_template WHERE id IN (SELECT id FROM test_accounts)
