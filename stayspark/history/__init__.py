"""Build and report on the booking status audit trail."""
