"""Column expression builders (all JVM-side) and the one Python page parser."""
