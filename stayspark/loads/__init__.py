"""Load inserts and updates into the core layer, validating all constraints first."""
