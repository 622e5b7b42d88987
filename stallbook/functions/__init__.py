"""SQL expressions for the warehouse's measures and conversions, shared by all jobs."""
