"""Trip models. All train without sampling, using aggregations and MLlib, and score in the JVM."""
