"""Security review jobs that detect data leaks, remediate them and verify the fixes."""
