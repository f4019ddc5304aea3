"""Report audits: key integrity, join fan-out, rule violations and grant reconciliation."""
