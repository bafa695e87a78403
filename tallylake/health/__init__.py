"""Health checks that detect silent failures in a telemetry pipeline."""
