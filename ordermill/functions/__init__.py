"""Column expressions shared by the reports. All are Spark built-ins, evaluated in the JVM."""
