"""Logical plans of the mart: dimensions, facts, measures, reports, audits and loads."""
