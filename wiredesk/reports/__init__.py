"""Operational reports and audits for feeds and sites."""
