"""Layer jobs, the daily refresh and the named queries built from them."""
