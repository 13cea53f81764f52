"""The jobs: one function per business question, reading a folder of input tables."""
