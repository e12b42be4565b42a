"""Bank transaction processing: database export, reconciliation and user reach metrics."""
