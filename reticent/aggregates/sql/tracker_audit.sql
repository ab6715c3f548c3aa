WITH cells AS (
    SELECT dept_id, title, count(*) AS n,
           count(*) FILTER (emp_id % 2 = 0) AS n_even,
           sum(if(emp_id % 2 = 0, salary, 0)) AS even_pay,
           count(*) FILTER (emp_id % 2 <> 0) AS n_odd,
           sum(if(emp_id % 2 <> 0, salary, 0)) AS odd_pay
    FROM employees GROUP BY ALL
), asked AS (
    SELECT dept_id, title, n, even_pay + odd_pay AS true_total, sum(n) OVER () AS everyone,
           sum(even_pay) OVER () + odd_pay AS with_tracker,
           sum(odd_pay) OVER () + even_pay AS with_complement,
           [sum(n_even) OVER () + n_odd, sum(n_odd) OVER () + n_even,
            sum(n_even) OVER (), sum(n_odd) OVER ()] AS sizes
    FROM cells
)
SELECT dept_id, title, list_min(sizes) >= 3 AND list_max(sizes) <= everyone - 3 AS is_recoverable,
       if(is_recoverable, with_tracker, NULL) AS sum_with_tracker,
       if(is_recoverable, with_complement, NULL) AS sum_with_complement,
       if(is_recoverable, true_total, NULL) AS recovered_sum
FROM asked
WHERE n < 3
