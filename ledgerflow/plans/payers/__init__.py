"""Resolve bank statement counterparties to customers."""
