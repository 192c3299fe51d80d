"""Analytical reports that go beyond simple fact table lookups."""
