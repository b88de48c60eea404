"""Reports: each reads the billing tables at a location and returns a DataFrame."""
