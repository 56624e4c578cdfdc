"""Test suite for stayspark."""
