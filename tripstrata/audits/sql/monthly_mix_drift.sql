WITH cells AS (
    SELECT date_trunc('month', pickup) AS month,
           unnest(['vendorid', 'passenger_count', 'payment_type', 'ratecodeid',
                   'pulocationid', 'dolocationid']) AS feature,
           unnest([vendorid, passenger_count, payment_type, ratecodeid, pulocationid, dolocationid]) AS value
    FROM silver
    WHERE pickup IS NOT NULL
), shares AS (
    SELECT feature, month, value, count(*) / sum(count(*)) OVER (PARTITION BY feature, month) AS share
    FROM cells
    GROUP BY 1, 2, 3
)
SELECT coalesce(n.feature, b.feature) AS feature,
       strftime(coalesce(n.month, b.month + INTERVAL 1 MONTH), '%Y-%m') AS pickup_month,
       sum(abs(coalesce(n.share, 0) - coalesce(b.share, 0))) / 2 AS drift,
       count(*) - count(b.share) AS new_values, count(*) - count(n.share) AS lost_values
FROM shares n
FULL JOIN shares b
       ON n.feature = b.feature AND n.month = b.month + INTERVAL 1 MONTH AND n.value IS NOT DISTINCT FROM b.value
GROUP BY 1, 2
HAVING count(n.share) > 0 AND count(b.share) > 0
