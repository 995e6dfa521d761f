"""tickscope: market tick and execution analytics as Spark DataFrame jobs."""
