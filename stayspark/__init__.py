"""Lodging analytics on Spark: validated loads, audit trails and revenue reports for hotels."""
