"""Models trained on transaction history."""
