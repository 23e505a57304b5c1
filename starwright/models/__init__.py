"""Models for entity resolution, product classification, late shipments and demand forecasting."""
