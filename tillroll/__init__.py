"""Product catalogue cleaning and retail sales reporting on Apache Spark."""

__version__ = "0.1.0"
