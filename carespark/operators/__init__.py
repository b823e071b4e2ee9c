"""DataFrame operators: staging, marts, anomaly scoring, reports and quality checks."""
