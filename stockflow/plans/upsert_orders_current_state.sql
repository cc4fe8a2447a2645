SELECT id, created_at, cancelled_at, schema_src, location_id, customer__first_name, customer__last_name, financial_status, _sdc_batched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_batched_at DESC NULLS LAST, (cancelled_at IS NOT NULL) DESC,
        financial_status DESC NULLS LAST, created_at DESC NULLS LAST, cancelled_at DESC NULLS LAST, schema_src DESC NULLS LAST,
        location_id DESC NULLS LAST, customer__first_name DESC NULLS LAST, customer__last_name DESC NULLS LAST) AS rn
    FROM shop_orders)
WHERE rn = 1
