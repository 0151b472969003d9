"""Sales, customer and product reports."""
