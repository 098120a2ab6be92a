"""Retail net sales: receipt line amounts minus promotion discounts."""
