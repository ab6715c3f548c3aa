"""Generic distributed operators with no personnel or permissions logic."""
