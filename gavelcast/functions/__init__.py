"""Null-aware column expressions that run entirely in the JVM."""
