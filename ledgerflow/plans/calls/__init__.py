"""The outbound call log: reply parsing, gateway monitoring and status reconciliation."""
