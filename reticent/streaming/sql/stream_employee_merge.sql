-- uses: merge_employee_changes
SELECT * FROM merge_employee_changes
