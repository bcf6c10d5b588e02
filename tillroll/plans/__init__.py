"""Query plans: each function composes lazy DataFrame operations into one report, feature table or model job."""
