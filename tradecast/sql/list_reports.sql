WITH r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS rank FROM saved_reports)
SELECT CAST(rank AS INTEGER) AS rank, r.id AS report_id, report_name, report_type, period_start, period_end,
       total_sales, total_revenue, a.full_name AS author_name
FROM r LEFT JOIN app_users a ON a.id = r.generated_by
WHERE rank <= 50
