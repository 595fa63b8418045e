"""Bank data mart: month-end balances and cash flows per account, with related reports and data quality checks."""
