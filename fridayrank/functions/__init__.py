"""Column expressions. All of them run in the JVM, with ANSI mode on or off."""
