"""Loan-ledger reports: arrears, running balances, reconciliation and the monthly store."""
