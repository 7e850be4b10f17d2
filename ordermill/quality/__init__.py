"""Data quality checks that surface data the reports would otherwise silently drop or duplicate."""
