"""The load plans: which tables each scheduled job loads, and in what order."""
