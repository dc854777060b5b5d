"""Store layouts, maintenance jobs and end-to-end review jobs."""
