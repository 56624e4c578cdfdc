"""Derived data: room inventory, reference numbers, prices and payments."""
