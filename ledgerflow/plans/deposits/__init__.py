"""Deposit reports: claim coverage, open amounts, processing stages and outliers."""
