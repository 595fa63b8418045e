"""The order mart: an SCD2 item dimension and an order fact table, loaded incrementally from change feeds."""
