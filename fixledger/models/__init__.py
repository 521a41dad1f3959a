"""Models for triage and remediation planning."""
