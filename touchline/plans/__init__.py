"""The jobs of the warehouse load: preparation, dimensions, loads, audits and reports."""
