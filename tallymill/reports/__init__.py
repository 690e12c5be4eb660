"""Read-only analyses of transactions, rates and deliveries."""
