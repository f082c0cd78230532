"""Payments, refunds and payment requests, and their links to the workflow system."""
