SELECT visit_month, category, sum(amount) AS revenue
FROM {{ paid_visits }} LEFT JOIN {{ site_dim }} USING (site_id)
GROUP BY visit_month, category
