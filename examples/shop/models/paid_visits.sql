SELECT * FROM {{ visit_fact }} WHERE status = 'paid'
