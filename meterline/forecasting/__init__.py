"""Trend lines and other models of hourly volume and trip duration."""
