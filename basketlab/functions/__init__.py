"""Column expressions over baskets, vectors and counts. All of them run in the JVM."""
