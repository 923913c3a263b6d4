SELECT
    (row_number() OVER (ORDER BY count(*) DESC, payment_method_id))::INT AS use_rank,
    payment_method_id,
    count(*) AS use_count,
    count(*) / sum(count(*)) OVER () AS use_share,
    coalesce(sum(actual_amount_paid), 0)::BIGINT AS amount_paid
FROM billing_events
WHERE payment_method_id IS NOT NULL
GROUP BY payment_method_id
QUALIFY use_rank <= 3
