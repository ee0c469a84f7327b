"""Customer reports: segments by period and market, purchase patterns and identity resolution."""
