"""Column expressions shared by the operators. All are evaluated in the JVM, without Python UDFs."""
