"""DataFrame transformations over readings, messages and raw-zone files."""
