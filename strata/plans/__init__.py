"""Table builders, checks, reports and jobs of the warehouse."""
