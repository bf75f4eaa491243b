"""DataFrame-to-DataFrame operators: interactions, graphs, ranking, components, telemetry."""
