"""DataFrame transformations. Those that accept ``by`` are applied per group of those columns."""
