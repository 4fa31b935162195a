"""The analyses: chart datasets, history tables, insights and report jobs."""
