"""Named report plans: each reads the trip tables from a folder and returns a DataFrame."""
