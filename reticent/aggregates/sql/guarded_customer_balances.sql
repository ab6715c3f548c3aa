WITH balances AS (
    SELECT n_name, c_mktsegment,
           CASE WHEN abs(c_acctbal) < 1e14
                THEN (c_acctbal::VARCHAR::DECIMAL(30, 4) * 10000)::HUGEINT END AS units
    FROM customer JOIN nation ON n_nationkey = c_nationkey
)
SELECT k, n_name, c_mktsegment,
       CASE WHEN count(units) >= k
            THEN ((sum(units) // count(units))::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4)
       END AS safe_avg_balance,
       CASE WHEN count(units) >= k THEN count(units) END AS group_size
FROM balances, (VALUES (3), (10)) thresholds(k)
GROUP BY k, n_name, c_mktsegment
