"""Jobs: named read-only queries, table creation, loads, rollup refresh, runs and views."""
