-- uses: build_employee_database, view_bypass_remediation, role_hierarchy_change
-- uses: split_release_linkage, dependency_inference_control, aggregate_inference_control
SELECT 1 AS stage_no, 'build_employee_database' AS stage, count(*) AS result_rows
FROM build_employee_database
UNION ALL SELECT 2, 'view_bypass_remediation', count(*) FROM view_bypass_remediation
UNION ALL SELECT 3, 'role_hierarchy_change', count(*) FROM role_hierarchy_change
UNION ALL SELECT 4, 'split_release_linkage', count(*) FROM split_release_linkage
UNION ALL SELECT 5, 'randomized_release', 2 * count(*) FROM employees
UNION ALL SELECT 6, 'dependency_inference_control', count(*) FROM dependency_inference_control
UNION ALL SELECT 7, 'aggregate_inference_control', count(*) FROM aggregate_inference_control
