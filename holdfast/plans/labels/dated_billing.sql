-- The billing rows that have a subscriber and two valid dates.
-- uses: calendar
SELECT
    msno, paid.day, expires.day AS expiry, coalesce(is_cancel = 1, false) AS cancels,
    payment_plan_days, is_auto_renew, actual_amount_paid
FROM billing_events
JOIN calendar AS paid ON paid.number = transaction_date
JOIN calendar AS expires ON expires.number = membership_expire_date
WHERE msno IS NOT NULL
