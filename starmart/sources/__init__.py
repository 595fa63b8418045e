"""Readers for raw tables and extracts, and storage for warehouse tables."""
