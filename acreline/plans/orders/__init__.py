"""Title orders, their prices and the title workflow."""
