SELECT visit_id, load_no, visited_at, member_id, site_id, status, amount FROM {{ visits }}
