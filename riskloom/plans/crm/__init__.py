"""Debt-settlement campaigns: CRM extract cleaning, conversion reports and dashboard marts."""
