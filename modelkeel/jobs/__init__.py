"""Jobs and workflows that update stored datasets, models and tracking tables."""
