"""Analytical queries on accidents by cause, day, location, weather and severity."""
