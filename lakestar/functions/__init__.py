"""Column-level helpers (JVM-side expressions), plus one small Python JSON diagnostic."""
