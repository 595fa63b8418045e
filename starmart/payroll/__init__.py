"""The payroll mart: employees, their assignments, and monthly pay and leave."""
