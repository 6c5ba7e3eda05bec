"""martflow: a PySpark analytics engine for medical-supply distribution data.

It cleans raw CSV drops, stages dispatch extracts, loads and upserts a star
schema, matches destinations to a facility master, audits amounts, scores
delivery risk with Spark ML and answers the lead-time, top-product, risk and
reconciliation KPIs.  Every operator is a function over DataFrames, so
Catalyst plans the work and executors do it.
"""

__version__ = "0.1.0"
