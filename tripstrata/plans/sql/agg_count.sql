SELECT pickup_month, count(*) AS "count" FROM silver GROUP BY ALL
