import pytest

from martflow.operators import matching
from martflow.plans import matching as match_jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tier_counts_add_up(spark, odd):
    enriched = match_jobs.enrich_location_dimension(spark, odd)
    counts = {r["match_tier"]: r["filas"] for r in matching.tier_counts(enriched).collect()}
    assert list(counts) == matching.TIERS
    assert sum(counts.values()) == enriched.count()
    metrics = {r["resultado"]: r["filas"] for r in matching.match_metrics(enriched).collect()}
    assert metrics["nombre"] == counts["nombre"] + counts["tokens"]
