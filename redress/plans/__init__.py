"""The complaint warehouse: staging, dimensions, fact, reports, checks and jobs."""
