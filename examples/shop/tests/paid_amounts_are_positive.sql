SELECT visit_id, amount FROM {{ paid_visits }} WHERE amount <= 0
