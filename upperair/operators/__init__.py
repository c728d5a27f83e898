"""DataFrame -> DataFrame operators: level cleaning, windows, metrics, views, audits."""
