"""Load definitions, orchestration, audit logging and isolation between loads."""
