"""DataFrame -> DataFrame operators: cleaning, enrichment, reports, quality, approximate and dashboard views."""
