"""carespark: an electronic-health-record warehouse built on Spark DataFrames.

Raw clinical extracts (patients, encounters, conditions, medications, procedures,
observations, immunizations and three reference tables) are checked, staged,
rolled up into marts, scored for cost and volume anomalies and exported for BI
tools. Every step is a DataFrame-in, DataFrame-out function, so Catalyst plans
the whole job and the work spreads across the cluster.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
