"""Summary reports on stock, visits and shipments."""
