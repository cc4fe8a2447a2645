-- Orders that hold both variants of a pair, against those that hold either.
WITH basket AS (
    SELECT DISTINCT _sdc_source_key_id AS order_id, variant_id FROM order_line_items
    WHERE quantity > 0 AND variant_id IS NOT NULL AND _sdc_source_key_id IN (
        SELECT id FROM shop_orders WHERE cancelled_at IS NULL AND (created_at - INTERVAL 4 HOUR)::DATE >= DATE '2020-09-09')
), sold AS (
    SELECT variant_id, count(*) AS orders FROM basket GROUP BY ALL
), pairs AS (
    SELECT a.variant_id AS variant_a, b.variant_id AS variant_b, count(*) AS orders_both
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.variant_id < b.variant_id GROUP BY ALL
)
SELECT variant_a, variant_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (a.orders * b.orders) AS lift
FROM pairs JOIN sold a ON a.variant_id = variant_a JOIN sold b ON b.variant_id = variant_b
