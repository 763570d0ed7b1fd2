"""The star schema for hospital costs and occupational wages, built on the generic operators."""
