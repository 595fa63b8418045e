"""The conformed date dimension shared by the marts."""
