"""DataFrame operators: filters, projections, rollups and record validation."""
