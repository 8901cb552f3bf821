SELECT site_id, site_name, category FROM {{ sites }}
