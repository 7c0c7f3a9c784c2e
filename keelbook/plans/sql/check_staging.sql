SELECT 'flat_rate_rows' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM flat_rates
UNION ALL SELECT 'message_rows', count(*), count(*) > 0 FROM load_broker_messages
UNION ALL SELECT 'claim_rows', count(*), count(*) > 0 FROM demurrage_claims
UNION ALL SELECT 'budget_rows', count(*), count(*) > 0 FROM bunker_budget
UNION ALL
SELECT 'repeated_invoices', count(*), count(*) = 0
FROM check_one_per_voyage WHERE table_name = 'freight_invoices'
UNION ALL
SELECT 'repeated_statements', count(*), count(*) = 0
FROM check_one_per_voyage WHERE table_name = 'laytime_statements'
