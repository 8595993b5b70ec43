"""Column expressions: business rules and text extraction, all evaluated inside the JVM."""
