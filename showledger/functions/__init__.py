"""Column functions that accept column names or SQL expressions and run entirely in the JVM."""
