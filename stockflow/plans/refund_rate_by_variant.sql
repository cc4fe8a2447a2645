-- uses: sales_lines
SELECT variant_id, CAST(sum(sales_quantity) AS BIGINT) AS units_sold, CAST(sum(refund_quantity) AS BIGINT) AS units_refunded,
       CASE WHEN sum(sales_quantity) <> 0 THEN sum(refund_quantity) / sum(sales_quantity) END AS refund_rate
FROM sales_lines WHERE variant_id IS NOT NULL GROUP BY ALL
