"""Read-only reports: KPIs, models, data quality checks and load change summaries."""
