"""Column expressions shared by all jobs (JVM-side, inside whole-stage codegen)."""
