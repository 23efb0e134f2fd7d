"""End-to-end plans that combine operators: evidence, assessment and dashboard."""
