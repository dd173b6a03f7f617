"""Column functions over JSON text."""
