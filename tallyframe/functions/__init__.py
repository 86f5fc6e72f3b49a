"""Column expressions. They run inside the JVM unless a module says otherwise."""
