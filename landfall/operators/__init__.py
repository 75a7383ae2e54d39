"""DataFrame operators of the loader: manifest, schemas, merges, checks and reports."""
