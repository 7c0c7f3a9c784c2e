"""Column expressions for manually entered values. All use Spark built-ins and run in the JVM."""
