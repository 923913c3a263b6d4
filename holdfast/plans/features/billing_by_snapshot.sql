-- Each subscriber's billing features at every snapshot.
-- uses: calendar, snapshots
SELECT
    snapshot_date,
    msno,
    count(payment_method_id) AS total_transactions,
    coalesce(sum(actual_amount_paid), 0)::DOUBLE AS total_payment,
    sum(payment_plan_days)::DOUBLE / nullif(count(payment_plan_days), 0) AS avg_plan_days,
    coalesce(sum(is_cancel), 0)::BIGINT AS total_cancel_count,
    count(*) FILTER (actual_amount_paid = 0) AS promo_transaction_count,
    coalesce(sum(is_auto_renew), 0)::BIGINT AS auto_renew_count,
    max(paid.day) AS last_transaction_date,
    max(expires.day) AS last_membership_expire_date,
    snapshot_date - last_transaction_date AS days_since_last_transaction,
    (last_membership_expire_date - snapshot_date)::DOUBLE AS days_until_membership_expire,
    total_payment / (total_transactions + 1e-6) AS avg_payment_value,
    least(greatest(total_cancel_count / (total_transactions + 1e-6), 0), 1) AS cancel_rate,
    least(promo_transaction_count / (total_transactions + 1e-6), 1) AS promo_ratio,
    least(greatest(auto_renew_count / (total_transactions + 1e-6), 0), 1) AS auto_renew_ratio
FROM billing_events
JOIN snapshots ON transaction_date <= cutoff
LEFT JOIN calendar AS paid ON paid.number = transaction_date
LEFT JOIN calendar AS expires ON expires.number = membership_expire_date
WHERE msno IS NOT NULL
GROUP BY snapshot_date, msno
