"""Audits of stored data: integrity rules, payment checks, double bookings and duplicate guests."""
