"""Column-level helpers shared by the sources and operators."""
