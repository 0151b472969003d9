"""Column expressions shared by loads, checks and reports. All of them run in the JVM."""
