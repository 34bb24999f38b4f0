"""Silver to gold: staging with data quality rules, SCD tables, KPIs and star joins."""
