"""Multi-step jobs: dashboard refresh, day-by-day flights, date ranges."""
