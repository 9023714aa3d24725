"""Collections reports: work lists, contact performance and recovery of overdue balances."""
