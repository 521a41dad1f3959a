"""User-facing jobs composed from sources and operators."""
