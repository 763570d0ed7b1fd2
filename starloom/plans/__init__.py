"""Jobs that modify a warehouse: extraction, loads, maintenance and exports."""
