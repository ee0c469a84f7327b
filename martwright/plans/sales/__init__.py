"""Sales reports: trends, rollups, product rankings and market basket analysis."""
