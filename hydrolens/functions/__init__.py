"""Column expressions used inside the operators. All are JVM-side built-ins."""
