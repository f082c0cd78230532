"""Create receipts from balanced claims, populate their bank fields, and validate them."""
