"""Data model: table schemas with their types, defaults, keys and constraints."""
