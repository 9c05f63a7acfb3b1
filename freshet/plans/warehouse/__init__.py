"""Warehouse inventory: reorder status, rolling seven-day sales, and stock coverage forecasts."""
