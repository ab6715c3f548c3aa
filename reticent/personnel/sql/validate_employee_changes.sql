-- uses: judged_changes
SELECT change_id, op, emp_id, verdict FROM judged_changes
