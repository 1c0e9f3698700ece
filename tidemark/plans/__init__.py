"""Climate presets and jobs: refresh pipelines, dashboard views, quality and history queries."""
