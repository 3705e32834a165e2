"""Retail pipelines: catalog, stock, carts, checkout, receipts, revenue, basket analysis and demand forecasting."""
