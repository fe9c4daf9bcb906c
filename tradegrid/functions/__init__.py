"""Column expressions for names, dates, periods and quantities. All run in the JVM, without Python UDFs."""
