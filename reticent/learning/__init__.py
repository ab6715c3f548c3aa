"""Statistical risk analysis: salary inference, misuse detection and unused privileges."""
