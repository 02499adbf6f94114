"""Maintain payee correction rules: analyse their effects and identify missing ones."""
