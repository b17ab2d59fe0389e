"""Schema-validated reads of the retail chain's tables and crash-safe writes of job output."""
