"""Readers and writers for input tables, CSV deliveries, the country list, predictions and persisted state."""
