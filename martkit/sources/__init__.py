"""Reading and writing: declared sources, the versioned table store, staged
file loading and the JDBC table copy."""
