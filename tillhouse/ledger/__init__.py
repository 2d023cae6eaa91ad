"""Ledger jobs: settlements, wallet balances, statements and refunds."""
