"""Plans: the warehouse as a unit, the warehouse jobs and the named queries."""
