"""Bank transactions: eligibility checks, delivery to the workflow system, and audits of unsent transactions."""
