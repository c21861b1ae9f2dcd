"""Pipeline stages that read and write the lake's tables. Every stage is idempotent and safe to interrupt."""
