-- Salaries as whole ten-thousandths, whose integer division truncates toward zero.
SELECT emp_id, dept_id, title, salary, (salary::DECIMAL(30, 4) * 10000)::HUGEINT AS units
FROM employees
