"""Read-only reports on adoption, answer quality, cost, knowledge sources, agents and API calls."""
