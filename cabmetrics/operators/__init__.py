"""``DataFrame -> DataFrame`` operators: cleaning, reports, rollups, dashboards and checks."""
