"""DataFrame operators: star schema, views, analytics, checks and approximations."""
