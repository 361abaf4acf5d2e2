"""Registry of all jobs, grouped by business domain."""

from tablewright.plans import (
    airline,
    buildings,
    demand,
    greenhouse,
    prices,
    reports,
    retail,
    vision,
)

DOMAINS = (airline, buildings, demand, greenhouse, prices, reports, retail, vision)
JOBS = tuple(job for domain in DOMAINS for job in domain.JOBS)
