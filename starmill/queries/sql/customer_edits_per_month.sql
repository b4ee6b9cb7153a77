-- Per month, the edits to customers and how many of them changed anything.
-- uses: ranked_customers
SELECT date_trunc('month', day)::DATE AS month, count(*) AS edits,
    count(*) FILTER (content IS DISTINCT FROM previous) AS changes
FROM (
    SELECT *, lag(content) OVER (PARTITION BY customer_id ORDER BY day) AS previous
    FROM (
        SELECT customer_id, coalesce(last_update, DATE '1937-01-01') AS day,
            arg_min([company_name, contact_name, contact_title, address, city, region, postal_code,
                country, phone, fax], place) AS content
        FROM ranked_customers GROUP BY ALL
    )
)
WHERE previous IS NOT NULL
GROUP BY ALL
