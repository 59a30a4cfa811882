"""Native column expressions: each takes and returns a ``Column`` and is evaluated entirely in the JVM."""
