"""Airline operations: check-in notifications and meal shortages."""
