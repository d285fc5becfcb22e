"""Multi-step plans: catalog tables and sinks, the daily report job, configured runs."""
