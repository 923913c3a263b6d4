-- uses: membership_spells
WITH risks AS (
    SELECT
        began_with_auto_renew,
        days,
        count(*) AS at_risk,
        count(*) FILTER (observed_days = days AND has_churned) AS churned,
        count(*) FILTER (observed_days = days AND NOT has_churned) AS censored
    FROM (SELECT DISTINCT began_with_auto_renew, observed_days AS days FROM membership_spells)
    JOIN membership_spells USING (began_with_auto_renew)
    WHERE observed_days >= days
    GROUP BY began_with_auto_renew, days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY began_with_auto_renew ORDER BY days) AS retained
FROM risks
