"""DataFrame -> DataFrame operators: staging, dimensions, facts, matching, quality, risk."""
