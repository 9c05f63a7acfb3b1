"""Onboarding of unknown JSON topics: schema inference and loading into typed tables."""
