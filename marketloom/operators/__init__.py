"""DataFrame transformations, organized into one package per business domain."""
