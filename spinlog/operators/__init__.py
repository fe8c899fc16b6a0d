"""DataFrame operators: staging, star schema, reports, quality, features."""
