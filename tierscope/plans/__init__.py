"""End-to-end plans: the price job, the click job, reports and per-query entry points."""
