SELECT member_id, email, tier FROM {{ members }}
