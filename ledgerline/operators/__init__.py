"""Reusable operators that Spark does not ship as one call: dense row ids,
primary-key checks and versioned (slowly changing) tables."""
