"""Football pipelines: manual workbooks to reports, a validated warehouse and attendance forecasts."""
