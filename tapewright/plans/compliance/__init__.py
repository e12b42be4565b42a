"""PII compliance: masking, audit logging and verification against the audit log."""
