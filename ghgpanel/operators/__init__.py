"""Composable ``DataFrame -> DataFrame`` steps; use them with ``df.transform``."""
