"""Dimensional warehouses on Spark: a bank's monthly account mart, an order mart and a payroll mart."""

__version__ = "0.1.0"
