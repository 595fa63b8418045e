"""Column expressions shared by the marts. All are independent of the session time zone."""
