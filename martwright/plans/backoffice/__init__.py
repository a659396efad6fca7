"""Back-office pipeline: an insert-only load of orders, with customers and a nested catalogue from separate systems."""
