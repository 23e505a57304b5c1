"""Reports on the existing warehouse and its source orders."""
