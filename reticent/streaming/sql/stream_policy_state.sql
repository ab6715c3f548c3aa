-- uses: policy_state
SELECT * FROM policy_state
