"""Column expressions shared by the jobs. All are built-in Spark expressions,
evaluated in the JVM inside whole-stage code generation."""
