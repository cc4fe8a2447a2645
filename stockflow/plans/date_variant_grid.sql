-- uses: unattributed_net_sales, report_calendar
WITH v AS (
    SELECT DISTINCT variant_id FROM unattributed_net_sales
    WHERE local_order_date BETWEEN (SELECT min(date) FROM report_calendar) AND (SELECT max(date) FROM report_calendar)
)
SELECT DISTINCT c.date, v.variant_id FROM report_calendar c CROSS JOIN v
UNION ALL
SELECT c.date, CAST(NULL AS BIGINT) FROM report_calendar c WHERE NOT EXISTS (SELECT 1 FROM v)
